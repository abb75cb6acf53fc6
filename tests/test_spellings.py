import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from caseatlas.quality.names import map_canonical_spellings
from caseatlas.quality.queries import country_spellings
from tests.compare import assert_rows, sorted_rows
from tests.samples import make_dataframe, report


def test_name_matching_ignores_only_case_accents_and_surrounding_spaces(spark):
    # The misspellings are synthetic test data.
    variants = ["S\u00e3o Vel", "Sa\u0303o Vel", " SAO VEL  "]
    distinct_names = ["Sao  Vel", "Sao Vel\t", "Sao-Vel", "S\u00f8o Vel", ""]
    reports = [
        report(1, 1, name) for name in [*variants, variants[0], *distinct_names, None]
    ]
    canonical_names = dict(
        sorted_rows(
            map_canonical_spellings(make_dataframe(spark, reports)).select(
                "country_region", "usual"
            )
        )
    )
    assert canonical_names == dict.fromkeys(variants, variants[0]) | {
        name: name for name in distinct_names
    }


@pytest.mark.parametrize("tables", ["large_data", "awkward_data"])
def test_country_spellings_match_python_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    names = pq.read_table(f"{data_dir}/reports.parquet")["country_region"].drop_null()
    name_counts = Counter(names.to_pylist())
    spellings_by_key = defaultdict(list)
    for name in sorted(name_counts, key=lambda name: (-name_counts[name], name)):
        base_chars = (
            c
            for c in unicodedata.normalize("NFD", name)
            if not 0x300 <= ord(c) <= 0x36F
        )
        spellings_by_key["".join(base_chars).lower().strip(" ")].append(name)
    expected = [
        (name, spellings[0], name_counts[name], len(spellings))
        for spellings in spellings_by_key.values()
        for name in spellings
    ]
    assert_rows(country_spellings(spark, data_dir), expected)
