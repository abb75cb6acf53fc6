"""Validate JSON values against JSON Schemas stored in a column, using only column expressions.

Supported keywords are ``type``, ``enum``, ``const``, ``minimum``, ``maximum``,
``exclusiveMinimum``, ``exclusiveMaximum``, ``minLength``, ``maxLength``, ``pattern`` (Java regex
syntax), ``minItems``, ``maxItems``, ``items``, ``required``, ``properties``,
``additionalProperties``, ``allOf``, ``anyOf``, ``oneOf``, ``not`` and ``$ref`` (a JSON pointer into
the same schema), at any depth.

Any other validation keyword, or a form of these that cannot be evaluated, is reported as
``unsupported``. Annotations (including ``format``) and unknown keywords are ignored.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseatlas.llm.frames import let

# Maps the first character of a JSON value to its type; any other character starts a number.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_UNSUPPORTED_KEYWORDS = """
    $dynamicRef $recursiveRef additionalItems contains dependencies dependentRequired
    dependentSchemas if maxProperties minProperties multipleOf patternProperties prefixItems
    propertyNames unevaluatedItems unevaluatedProperties uniqueItems
""".split()
# Keywords whose result depends on how many of their branches a value matches.
_COMBINATORS = ["anyOf", "oneOf", "not"]
# An error's scope is the branch it invalidates. Errors in the root scope invalidate the whole value.
_ROOT_SCOPE = ""


def find_schema_violations(value: Column, schema: Column) -> Column:
    """Validate a variant ``value`` against a JSON string ``schema``; return ``path: keyword`` errors.

    The value is traversed breadth-first, then combinators are resolved from the innermost out.
    Schema depth is bounded by its bracket count, though ``$ref`` can repeat that depth once per
    nesting level of the value.
    """

    def visit_level(state: Column, level: Column) -> Column:
        def flat_map_nodes(func: Callable[[Column, Column], Column]) -> Column:
            def apply_with_name(node: Column, index: Column) -> Column:
                return func(node, F.concat_ws(".", level, index))

            return F.flatten(F.transform(state.nodes, apply_with_name))

        nodes = flat_map_nodes(lambda node, name: _child_nodes(node, name, state.root))
        errors = F.concat(
            state.faults,
            flat_map_nodes(lambda node, _: _collect_node_errors(node, state.root)),
        )
        next_state = _make_state(
            state.root,
            nodes,
            errors,
            F.concat(flat_map_nodes(_get_combinators), state.choices),
        )
        return F.when(F.size(state.nodes) > 0, next_state).otherwise(state)

    def count_brackets(json: Column) -> Column:
        return F.coalesce(
            F.length(json) - F.length(F.translate(json, "{[", "")), F.lit(0)
        )

    root = F.try_parse_json(schema)
    root_nodes = F.array(_make_node(F.lit("$"), value, root, F.lit(_ROOT_SCOPE)))
    error_ddl = "scope: string, text: string"
    combinator_ddl = (
        f"fault: struct<{error_ddl}>, keyword: string, scopes: array<string>"
    )
    initial_state = _make_state(
        root,
        root_nodes,
        *(
            F.array().cast(f"array<struct<{ddl}>>")
            for ddl in (error_ddl, combinator_ddl)
        ),
    )
    max_passes = F.when(
        schema.contains("$ref"), count_brackets(F.to_json(value)) + 1
    ).otherwise(1)
    levels = F.sequence(F.lit(0), (count_brackets(schema) + 1) * max_passes)
    return F.aggregate(levels, initial_state, visit_level, _resolve_combinators)


def _make_state(
    root: Column, nodes: Column, errors: Column, combinators: Column
) -> Column:
    fields = {"root": root, "nodes": nodes, "faults": errors, "choices": combinators}
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def _make_node(
    path: Column,
    value: Column,
    schema: Column,
    scope: Column,
    refs: Column | None = None,
) -> Column:
    """Build a node pairing a value with a schema and the references already followed for it."""
    refs = F.array().cast("array<string>") if refs is None else refs
    fields = {
        "path": path,
        "value": value,
        "schema": schema,
        "scope": scope,
        "refs": refs,
    }
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def _make_error(scope: Column, message: Column) -> Column:
    return F.struct(scope.alias("scope"), message.alias("text"))


def _get_keyword(node: Column, name: str, data_type: str) -> Column:
    return F.try_variant_get(node["schema"], f"$.{name}", data_type)


def _array_or_empty(items: Column) -> Column:
    return F.coalesce(items, F.array())


def _object_members(node: Column) -> Column:
    return F.try_variant_get(node.value, "$", "map<string, variant>")


def _array_items(node: Column) -> Column:
    return F.try_variant_get(node.value, "$", "array<variant>")


def _child_nodes(node: Column, name: Column, root: Column) -> Column:
    """Return a node for each member, item, ``$ref`` target and branch that has a subschema."""

    def make_member_node(entry: Column) -> Column:
        property_schema = F.try_element_at(
            _get_keyword(node, "properties", "map<string, variant>"), entry.key
        )
        schema = F.coalesce(
            property_schema, _get_keyword(node, "additionalProperties", "variant")
        )
        return _make_node(
            F.concat(node.path, F.lit("."), entry.key), entry.value, schema, node.scope
        )

    def make_item_node(value: Column, index: Column) -> Column:
        path = F.format_string("%s[%d]", node.path, index)
        return _make_node(
            path, value, _get_keyword(node, "items", "variant"), node.scope
        )

    def make_subschema_node(schema: Column, scope: Column) -> Column:
        return _make_node(node.path, node.value, schema, scope, node.refs)

    def expand_branches(keyword: Column) -> Column:
        def make_branch_node(schema: Column, index: Column) -> Column:
            branch_scope = F.concat_ws(".", name, keyword, index)
            return make_subschema_node(
                schema, F.when(keyword == "allOf", node.scope).otherwise(branch_scope)
            )

        return F.transform(_combinator_branches(node, keyword), make_branch_node)

    member_nodes = F.transform(F.map_entries(_object_members(node)), make_member_node)
    children = F.concat(
        _array_or_empty(member_nodes),
        _array_or_empty(F.transform(_array_items(node), make_item_node)),
    )
    refs = F.array_append(node.refs, _get_keyword(node, "$ref", "string"))
    ref_node = _make_node(
        node.path, node.value, _resolve_ref(node, root), node.scope, refs
    )
    branch_nodes = F.flatten(
        F.transform(_present_keywords(node, ["allOf", *_COMBINATORS]), expand_branches)
    )
    children = F.concat(children, F.array(ref_node), branch_nodes)
    return F.filter(children, lambda child: child["schema"].isNotNull())


def _present_keywords(node: Column, keywords: list[str]) -> Column:
    schema_keys = F.map_keys(
        F.try_variant_get(node["schema"], "$", "map<string, variant>")
    )
    return _array_or_empty(
        F.filter(schema_keys, lambda keyword: keyword.isin(keywords))
    )


def _combinator_branches(node: Column, keyword: Column) -> Column:
    keyword_value = F.try_variant_get(node["schema"], "$", "map<string, variant>")[
        keyword
    ]
    return F.coalesce(
        F.try_variant_get(keyword_value, "$", "array<variant>"), F.array(keyword_value)
    )


def _resolve_ref(node: Column, root: Column) -> Column:
    """Return the schema that ``$ref`` points to, or null if it is external, missing or circular."""

    def resolve_token(schema: Column, token: Column) -> Column:
        key = F.replace(
            F.replace(token, F.lit("~1"), F.lit("/")), F.lit("~0"), F.lit("~")
        )
        member = F.try_element_at(
            F.try_variant_get(schema, "$", "map<string, variant>"), key
        )
        item = F.get(
            F.try_variant_get(schema, "$", "array<variant>"), key.try_cast("int")
        )
        return F.coalesce(member, item)

    ref = _get_keyword(node, "$ref", "string")
    tokens = F.split(F.try_url_decode(F.replace(ref, F.lit("+"), F.lit("%2B"))), "/")
    is_resolvable = ref.rlike("^#(/|$)") & ~F.array_contains(node.refs, ref)
    return F.when(
        is_resolvable,
        F.aggregate(F.slice(tokens, 2, F.size(tokens)), root, resolve_token),
    )


def _get_combinators(node: Column, name: Column) -> Column:
    """Return each combinator in a schema, with its branch scopes and the error to report on failure."""

    def make_combinator(keyword: Column) -> Column:
        branches = _combinator_branches(node, keyword)
        scopes = F.transform(
            branches, lambda _, index: F.concat_ws(".", name, keyword, index)
        )
        error = _make_error(node.scope, F.concat(node.path, F.lit(": "), keyword))
        return F.struct(
            error.alias("fault"), keyword.alias("keyword"), scopes.alias("scopes")
        )

    return F.transform(_present_keywords(node, _COMBINATORS), make_combinator)


def _resolve_combinators(state: Column) -> Column:
    """Evaluate every combinator and return the error messages in the root scope."""

    def apply_combinator(errors: Column, combinator: Column) -> Column:
        n_matches = F.size(F.array_except(combinator.scopes, errors.scope))
        is_satisfied = F.when(combinator.keyword == "anyOf", n_matches > 0).when(
            combinator.keyword == "oneOf", n_matches == 1
        )
        return F.when(is_satisfied.otherwise(n_matches == 0), errors).otherwise(
            F.concat(errors, F.array(combinator.fault))
        )

    errors = F.aggregate(state.choices, state.faults, apply_combinator)
    return F.filter(errors, lambda error: error.scope == _ROOT_SCOPE).text


def _collect_node_errors(node: Column, root: Column) -> Column:
    """Return a node's errors. Unsupported keywords are always reported, even inside a branch."""

    def make_unsupported_error(keyword: Column) -> Column:
        return _make_error(
            F.lit(_ROOT_SCOPE), F.concat(node.path, F.lit(": unsupported "), keyword)
        )

    schema_json = F.to_json(node["schema"])
    unsupported_conditions = {
        "$ref": _resolve_ref(node, root).isNull(),
        # A nested ``$id`` changes the base URI of the references below it.
        "$id": schema_json.contains("$ref") & (schema_json != F.to_json(root)),
        "pattern": _get_valid_pattern(node).isNull(),
        "items": _get_keyword(node, "items", "array<variant>").isNotNull(),
        "exclusiveMinimum": _get_numeric_bound(node, "exclusiveMinimum").isNull(),
        "exclusiveMaximum": _get_numeric_bound(node, "exclusiveMaximum").isNull(),
    }
    unsupported_forms = (
        F.when(_get_keyword(node, keyword, "variant").isNotNull() & condition, keyword)
        for keyword, condition in unsupported_conditions.items()
    )
    keywords = F.concat(
        _present_keywords(node, _UNSUPPORTED_KEYWORDS),
        F.filter(F.array(*unsupported_forms), F.isnotnull),
    )
    errors = F.transform(
        _check_constraints(node), lambda message: _make_error(node.scope, message)
    )
    return F.concat(errors, F.transform(keywords, make_unsupported_error))


def _get_numeric_bound(node: Column, name: str) -> Column:
    """Return a keyword's numeric value. Booleans from older drafts must not be cast to 0 or 1."""
    return F.to_json(_get_keyword(node, name, "variant")).try_cast("double")


def _get_valid_pattern(node: Column) -> Column:
    """Return ``pattern`` if it compiles, else null; matching an invalid regex would fail the job."""
    pattern = _get_keyword(node, "pattern", "string")
    compiled = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    )
    return F.when(pattern.isNotNull(), compiled)


def _check_constraints(node: Column) -> Column:
    """Return the constraint violations of a node's value, without validating its children."""

    def error_if(keyword: str, is_violated: Column) -> Column:
        return F.when(is_violated, F.concat(node.path, F.lit(f": {keyword}")))

    def check_bounds(
        actual: Column, min_keyword: str, max_keyword: str
    ) -> list[Column]:
        return [
            error_if(min_keyword, actual < _get_keyword(node, min_keyword, "double")),
            error_if(max_keyword, actual > _get_keyword(node, max_keyword, "double")),
        ]

    def check_value(json: Column) -> Column:
        types = F.map_from_arrays(
            F.lit(list(_TYPE_BY_FIRST_CHAR)), F.lit(list(_TYPE_BY_FIRST_CHAR.values()))
        )
        json_type = F.coalesce(
            F.try_element_at(types, F.substring(json, 1, 1)), F.lit("number")
        )
        number = F.when(json_type == "number", json.try_cast("double"))
        text = F.when(
            json_type == "string", F.try_variant_get(node.value, "$", "string")
        )
        expected_types = F.coalesce(
            _get_keyword(node, "type", "array<string>"),
            F.array(_get_keyword(node, "type", "string")),
        )
        actual_types = F.array(
            json_type, F.when(number % 1 == 0, "integer").otherwise(json_type)
        )
        enum_values = F.transform(
            _get_keyword(node, "enum", "array<variant>"), lambda value: F.to_json(value)
        )
        errors = F.array(
            error_if("not allowed", F.to_json(node["schema"]) == "false"),
            error_if("type", ~F.arrays_overlap(actual_types, expected_types)),
            error_if("enum", ~F.array_contains(enum_values, json)),
            error_if(
                "const", F.to_json(_get_keyword(node, "const", "variant")) != json
            ),
            *check_bounds(number, "minimum", "maximum"),
            error_if(
                "exclusiveMinimum",
                number <= _get_numeric_bound(node, "exclusiveMinimum"),
            ),
            error_if(
                "exclusiveMaximum",
                number >= _get_numeric_bound(node, "exclusiveMaximum"),
            ),
            error_if("pattern", ~F.regexp_like(text, _get_valid_pattern(node))),
            *check_bounds(F.length(text), "minLength", "maxLength"),
            *check_bounds(F.array_size(_array_items(node)), "minItems", "maxItems"),
        )
        return F.filter(errors, F.isnotnull)

    missing_keys = F.array_except(
        _get_keyword(node, "required", "array<string>"),
        F.map_keys(_object_members(node)),
    )
    required_errors = F.transform(
        missing_keys, lambda name: F.format_string("%s.%s: required", node.path, name)
    )
    return F.concat(
        let(F.coalesce(F.to_json(node.value), F.lit("null")), check_value),
        _array_or_empty(required_errors),
    )
