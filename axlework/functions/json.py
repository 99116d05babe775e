"""Strict parsing of JSON objects whose fields may be missing, duplicated or of any type."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from axlework.functions.numbers import plain_decimal
from axlework.functions.planning import bind

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unreadable",
}


def parse_strict_object(payload: Column, field_names: Sequence[str]) -> Column:
    """Parse ``field_names`` into a struct of variants, or return null unless the payload is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the payload is wrapped in an array
    and followed by a sentinel containing its hash. The sentinel is the second element only for a single value.
    """
    sentinel = F.xxhash64(payload).cast("string")
    wrapped = F.concat(
        F.lit('{"items":['), payload, F.lit(',{"_seal":'), sentinel, F.lit("}]}")
    )

    def parse_as(field_type: str) -> Column:
        fields_ddl = ", ".join(f"`{name}` {field_type}" for name in field_names)
        return F.from_json(
            wrapped,
            f"items array<struct<{fields_ddl}, _seal string>>, _unreadable string",
            _STRICT_JSON_OPTIONS,
        )

    def unwrap(parsed: Column) -> Column:
        return F.when(
            F.get(parsed["items"], 1)["_seal"] == sentinel, F.get(parsed["items"], 0)
        )

    def fill_unparsed_fields(variants: Column, strings: Column) -> Column:
        """Replace objects that have duplicate keys, which a variant cannot represent, with empty objects."""
        placeholders = {
            name: F.when(unwrap(strings)[name].isNotNull(), F.parse_json(F.lit("{}")))
            for name in field_names
        }
        merged = F.struct(
            *(
                F.coalesce(unwrap(variants)[name], placeholders[name]).alias(name)
                for name in field_names
            )
        )
        return F.when(
            strings["_unreadable"].isNull() & unwrap(strings).isNotNull(), merged
        )

    def unwrap_with_fallback(variants: Column) -> Column:
        fallback = bind(
            parse_as("string"), lambda strings: fill_unparsed_fields(variants, strings)
        )
        return F.when(
            variants["_unreadable"].isNull(), unwrap(variants).dropFields("_seal")
        ).otherwise(fallback)

    return bind(parse_as("variant"), unwrap_with_fallback)


def is_missing(field: Column) -> Column:
    """Return true if the field is absent or JSON null."""
    return field.isNull() | F.is_variant_null(field)


def as_string(field: Column) -> Column:
    return F.when(F.schema_of_variant(field) == "STRING", field.try_cast("string"))


def as_number(field: Column) -> Column:
    return F.when(
        ~F.schema_of_variant(field).isin("STRING", "BOOLEAN"), field.try_cast("double")
    )


def as_decimal(field: Column) -> Column:
    """Cast a JSON number or plain decimal string to double. Return null for anything else."""
    return F.coalesce(as_number(field), plain_decimal(as_string(field)))
