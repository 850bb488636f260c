"""Strict JSON parsing and JSON Schema validation as column expressions on Spark's variant type."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns that identify a JSON type by the first character of the serialized value.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "boolean": "^[tf]",
    "null": "^n",
    "number": "^[-0-9]",
    "integer": "^[-0-9]",
}
_BOUND_KEYWORDS = {
    "number": ("minimum", "maximum"),
    "string": ("minLength", "maxLength"),
    "array": ("minItems", "maxItems"),
}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}
_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "items",
    "properties",
    "required",
    "additionalProperties",
}.union(*_BOUND_KEYWORDS.values())


def parse_strict_json(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one JSON value with no duplicate keys."""
    # The parser ignores anything after the first value, so wrap the text in an array ending in a sentinel.
    # A text can't contain its own hash, so it can't forge the sentinel.
    sentinel = F.sha2(text, 256)

    def unwrap_value(pair: Column) -> Column:
        return F.when(
            F.try_variant_get(pair, "$[1]", "string") == sentinel,
            F.try_variant_get(pair, "$[0]", "variant"),
        )

    wrapped = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    return F.transform(F.array(F.try_parse_json(wrapped)), unwrap_value)[0]


def find_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Validate a variant against ``schema`` and return an array of ``"<path>: <keyword>"`` violations.

    SQL null yields an empty array. Unsupported keywords raise ``ValueError`` rather than being ignored.
    """
    unsupported = set(schema) - _KEYWORDS - _ANNOTATIONS
    if unsupported or isinstance(schema.get("additionalProperties"), Mapping):
        raise ValueError(
            f"unsupported JSON Schema at {path}: {sorted(unsupported) or 'additionalProperties'}"
        )
    text = F.to_json(value)

    def cast_if_type(json_type: str, sql_type: str) -> Column:
        return F.when(
            text.rlike(_TYPE_PATTERNS[json_type]),
            F.try_variant_get(value, "$", sql_type),
        )

    number = cast_if_type("number", "double")
    string = cast_if_type("string", "string")
    elements = cast_if_type("array", "array<variant>")
    members = cast_if_type("object", "map<string, variant>")
    failure_conditions: dict[str, Column] = {}
    if types := schema.get("type"):
        types = [types] if isinstance(types, str) else types
        has_fraction = F.coalesce(number % 1 != 0, F.lit(False)) & F.lit(
            "number" not in types
        )
        failure_conditions["type"] = (
            ~text.rlike("|".join(_TYPE_PATTERNS[t] for t in types)) | has_fraction
        )
    if "enum" in schema:
        failure_conditions["enum"] = ~text.isin(
            *(F.to_json(F.parse_json(F.lit(json.dumps(v)))) for v in schema["enum"])
        )
    if "pattern" in schema:
        failure_conditions["pattern"] = ~string.rlike(schema["pattern"])
    measures = number, F.length(string), F.array_size(elements)
    for measure, (min_keyword, max_keyword) in zip(
        measures, _BOUND_KEYWORDS.values(), strict=True
    ):
        failure_conditions |= (
            {min_keyword: measure < schema[min_keyword]}
            if min_keyword in schema
            else {}
        )
        failure_conditions |= (
            {max_keyword: measure > schema[max_keyword]}
            if max_keyword in schema
            else {}
        )
    properties = schema.get("properties", {})
    for name in schema.get("required", ()):
        failure_conditions[f"required {name}"] = ~F.map_contains_key(members, name)
    if schema.get("additionalProperties") is False:
        failure_conditions["additionalProperties"] = F.exists(
            F.map_keys(members), lambda key: ~key.isin(list(properties))
        )

    violations = [
        F.array(F.when(condition, f"{path}: {rule}"))
        for rule, condition in failure_conditions.items()
    ]
    violations += [
        find_violations(members[name], subschema, f"{path}.{name}")
        for name, subschema in properties.items()
    ]
    if "items" in schema:
        item_violations = F.transform(
            elements,
            lambda element: find_violations(element, schema["items"], f"{path}[]"),
        )
        violations.append(F.coalesce(F.flatten(item_violations), F.array()))
    return F.array_distinct(
        F.array_compact(F.concat(F.array().cast("array<string>"), *violations))
    )
