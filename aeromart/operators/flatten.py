"""Extract named, typed fields from a JSON string column, parsing each record once."""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from aeromart.functions import json_text
from aeromart.session import allow_duplicate_json_keys

WHOLE_TEXT = "$"

_Path = tuple[str, ...]
_STANDARD_JSON = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'suspect')"
)


class _Kind(NamedTuple):
    sql_type: str
    read: Callable[[str], str]
    needs_json_type: bool = False


KINDS = {
    "text": _Kind("string", str),
    "date": _Kind("date", json_text.iso_date),
    "time": _Kind("timestamp", json_text.iso_time),
    "rounded": _Kind("bigint", json_text.rounded_integer),
    "number": _Kind("double", json_text.json_number, needs_json_type=True),
    "boolean": _Kind("boolean", json_text.json_boolean, needs_json_type=True),
    "present": _Kind("boolean", "({} IS NOT NULL)".format, needs_json_type=True),
}
_FALLIBLE_KINDS = ("date", "time", "rounded")


@dataclass(frozen=True)
class Field:
    """A field to extract: output column name, case-sensitive dotted path, and a `KINDS` key."""

    name: str
    path: str
    kind: str = "text"

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(
                f"unknown kind {self.kind!r}; choose from {', '.join(KINDS)}"
            )
        if not re.fullmatch(r"\w+", self.name):
            raise ValueError(f"{self.name!r} is not a column name")
        if not all(re.fullmatch(r"[\w -]+", key) for key in self.keys):
            raise ValueError(f"{self.path!r} is not a dotted path of plain keys")

    @property
    def keys(self) -> _Path:
        """The keys along the path, outermost first."""
        return tuple(self.path.split("."))

    @property
    def ddl(self) -> str:
        """The column definition as a DDL string."""
        return f"{self.name} {KINDS[self.kind].sql_type}"


def read_fields(
    df: DataFrame, column: str, fields: Sequence[Field], *, strict: bool = False
) -> DataFrame:
    """Add one column per field, extracted from the JSON string in `column`.

    Missing paths, JSON nulls, malformed JSON and unparseable values yield null. With `strict`, the
    last two fail the query instead, regardless of which columns are selected downstream.
    """
    parsed, exprs = _parse_fields(df, column, fields)
    if strict:
        invalid_paths = _unreadable_paths_sql(exprs)
        message = f"concat('Unreadable ', array_join({invalid_paths}, ', '), ' in ', {column})"
        parsed = parsed.filter(
            f"assert_true(size({invalid_paths}) = 0, {message}) IS NULL"
        )
    values = [
        f"{KINDS[field.kind].read(expr)} AS `{field.name}`"
        for field, expr in exprs.items()
    ]
    return parsed.selectExpr(*df.columns, *values)


def unreadable_fields(df: DataFrame, column: str, fields: Sequence[Field]) -> DataFrame:
    """Return one row per value that would fail `read_fields` in strict mode.

    Adds `field_path`, which is `WHOLE_TEXT` for malformed JSON, and `raw_value`, which holds the
    value if it is a JSON string.
    """
    parsed, exprs = _parse_fields(
        df, column, [field for field in fields if field.kind in _FALLIBLE_KINDS]
    )
    value_sql = (
        f"try_variant_get({json_text.as_variant(column)}, concat('$.', field_path))"
    )
    return parsed.selectExpr(
        *df.columns, f"explode({_unreadable_paths_sql(exprs)}) AS field_path"
    ).selectExpr("*", f"{json_text.json_string(value_sql)} AS raw_value")


def with_struct(df: DataFrame, column: str, struct_type: str, name: str) -> DataFrame:
    """Parse the JSON object in `column` into the struct `name` and a `<name>_well_formed` flag.

    The struct is null for malformed JSON and non-object values. A field whose type does not match
    `struct_type` is null and does not affect the other fields.
    """
    allow_duplicate_json_keys(df.sparkSession)
    members = f"parsed.{json_text.SENTINEL}"
    schema = f"{json_text.SENTINEL} map<string, {struct_type}>, suspect string"
    parse_sql = f"from_json({json_text.wrap_with_sentinel(column)}, '{schema}', {_STANDARD_JSON})"
    # from_json marks both syntax errors and type mismatches as corrupt, and keeps partial results
    # for both. Only syntax errors are malformed JSON, so the few corrupt records are reparsed.
    well_formed = (
        f"if(parsed.suspect IS NULL, map_keys({members}) = array('value', '{json_text.SENTINEL}'),"
        f" {json_text.as_variant(column)} IS NOT NULL)"
    )
    valid_result = f"({members}.value AS value, true)"
    validate_sql = (
        f"parsed -> if({well_formed}, {valid_result}, (NULL AS value, false))"
    )
    # Catalyst inlines a projected expression into every pushed-down predicate, which would parse
    # the JSON once per predicate. Wrapping the expression in a generator prevents this.
    generator_sql = f"inline(transform(array({parse_sql}), {validate_sql}))"
    return df.selectExpr("*", f"{generator_sql} AS ({name}, {name}_well_formed)")


def with_variant(df: DataFrame, column: str, name: str) -> DataFrame:
    """Parse the JSON in `column` into the variant column `name`, which is null if malformed."""
    allow_duplicate_json_keys(df.sparkSession)
    return df.selectExpr(
        "*", f"explode(array({json_text.as_variant(column)})) AS {name}"
    )


def _parse_fields(
    df: DataFrame, column: str, fields: Sequence[Field]
) -> tuple[DataFrame, dict[Field, str]]:
    """Parse only the paths in `fields`; return the result and SQL for each field's raw value."""
    leaves = _leaf_types(fields)
    parsed = with_struct(df, column, _struct_type(leaves), "_record")
    return parsed, {field: _raw_value_sql(field, leaves) for field in fields}


def _leaf_types(fields: Sequence[Field]) -> dict[_Path, str]:
    """Map each leaf path to string, or to variant if its JSON type or nested paths are needed."""
    parents = {
        field.keys[:depth] for field in fields for depth in range(1, len(field.keys))
    }
    variant_paths = {
        field.keys
        for field in fields
        if KINDS[field.kind].needs_json_type or field.keys in parents
    }
    return {
        field.keys: "variant" if field.keys in variant_paths else "string"
        for field in fields
        if not any(
            field.keys[:depth] in variant_paths for depth in range(1, len(field.keys))
        )
    }


def _struct_type(leaves: dict[_Path, str]) -> str:
    if () in leaves:
        return leaves[()]
    children = defaultdict(dict)
    for path, sql_type in leaves.items():
        children[path[0]][path[1:]] = sql_type
    members = ", ".join(
        f"`{key}`: {_struct_type(subtree)}" for key, subtree in children.items()
    )
    return f"struct<{members}>"


def _raw_value_sql(field: Field, leaves: dict[_Path, str]) -> str:
    leaf = next(path for path in leaves if field.keys[: len(path)] == path)
    leaf_sql = ".".join(["_record", *(f"`{key}`" for key in leaf)])
    subpath = "".join(f'["{key}"]' for key in field.keys[len(leaf) :])
    target_type = "variant" if KINDS[field.kind].needs_json_type else "string"
    if not subpath and target_type == leaves[leaf]:
        return leaf_sql
    return f"try_variant_get({leaf_sql}, '${subpath}', '{target_type}')"


def _unreadable_paths_sql(exprs: dict[Field, str]) -> str:
    checks = [f"if(_record_well_formed, NULL, '{WHOLE_TEXT}')"] + [
        f"if({expr} IS NOT NULL AND {KINDS[field.kind].read(expr)} IS NULL, '{field.path}', NULL)"
        for field, expr in exprs.items()
        if field.kind in _FALLIBLE_KINDS
    ]
    return f"array_compact(array({', '.join(checks)}))"
