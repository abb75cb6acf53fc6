"""Column names and table schemas shared across the library."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DAY = "updated"
PLACE = ("country_region", "admin_region_1", "admin_region_2")
POSITION = ("latitude", "longitude")
POINT = ("region", *POSITION)
CHANGES = ("confirmed_change", "deaths_change")
MEASURES = ("confirmed", "death")
MEASURE_OF_CHANGE = dict(zip(CHANGES, MEASURES, strict=True))

# The country name under which the source publishes its global total.
WORLD = "Worldwide"

# Columns required by the loads, in their widest accepted types. A source may have extra columns.
REPORT_SCHEMA = StructType(
    [StructField(DAY, DateType())]
    + [StructField(name, StringType()) for name in PLACE]
    + [StructField(name, DoubleType()) for name in POSITION]
    + [StructField(name, LongType()) for name in CHANGES]
)

# Full schema of a report file. Streaming reads must declare it before any file has arrived.
FEED_SCHEMA = StructType(
    [StructField("id", LongType())]
    + [REPORT_SCHEMA[name] for name in (DAY, *PLACE, *POSITION)]
    + [
        StructField(name, IntegerType())
        for name in (*CHANGES, "confirmed_total", "deaths_total", "recovered_change")
    ]
    + [StructField("load_time", TimestampNTZType()), StructField("note", StringType())]
)

PLACE_DDL = ", ".join(f"{name} string" for name in PLACE)

_NARROWER_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "smallint": ("tinyint",),
    "double": ("float",),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or a column has an incompatible type."""


def require_report_columns(reports: DataFrame) -> DataFrame:
    """Return ``reports`` unchanged, or raise ``SchemaError`` listing missing or mistyped columns."""
    actual_types = dict(reports.dtypes)
    errors = []
    for field in REPORT_SCHEMA:
        expected = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] not in (
            expected,
            *_NARROWER_TYPES.get(expected, ()),
        ):
            errors.append(f"{field.name} is {actual_types[field.name]}, not {expected}")
    if errors:
        raise SchemaError("unusable reports: " + "; ".join(errors))
    return reports


def merged_schema(existing: StructType, incoming: StructType) -> StructType:
    """Merge two schemas, matching column names case-insensitively and widening types as needed."""
    columns = {}
    for field in (*existing, *incoming):
        name, data_type = columns.setdefault(
            field.name.lower(), (field.name, field.dataType)
        )
        old_type = data_type.simpleString()
        new_type = field.dataType.simpleString()
        if old_type in _NARROWER_TYPES.get(new_type, ()):
            columns[name.lower()] = name, field.dataType
        elif new_type not in (old_type, *_NARROWER_TYPES.get(old_type, ())):
            raise SchemaError(
                f"{name} is stored as {old_type}, and cannot also hold {new_type}"
            )
    return StructType([StructField(*column) for column in columns.values()])


@dataclass(frozen=True)
class ServingSchema:
    """Schema of a dashboard serving table: a date, a label and two 32-bit measures."""

    name: str
    label: str
    max_label_length: int
    coordinates: tuple[str, ...] = ()

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(DAY, DateType()), StructField(self.label, StringType())]
            + [StructField(name, DoubleType()) for name in self.coordinates]
            + [StructField(name, IntegerType()) for name in ("death", "confirmed")]
        )

    @property
    def columns(self) -> list[str]:
        return self.struct.fieldNames()


# Serving table limits: maximum label lengths, ten-digit coordinates with six decimal places,
# and signed 32-bit measures.
REGIONAL = ServingSchema("regional_based", "region", 128, POSITION)
COUNTRY = ServingSchema("country_based", "country", 32)
COORDINATE_LIMIT = 10_000
COORDINATE_DECIMALS = 6
MAX_MEASURE = 2_147_483_647
