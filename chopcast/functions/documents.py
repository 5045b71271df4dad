"""Strict parsing of JSON documents.

``from_json`` stops after the first value and ignores trailing content, so it would accept a
download with an error page appended. To detect this, the text is parsed as the first element of
an array whose second element is a sentinel. The parser only reaches the sentinel if the text is
exactly one JSON value. The sentinel is a hash of the text, so the text cannot spoof it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chopcast.functions.numeric import as_column, finite_or_null, bind_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class DocumentType:
    """A document schema and a matching JSON template with a placeholder for the sentinel."""

    schema: str
    seal_template: str

    def parse(self, text: Column | str) -> Column:
        """Parse the text, returning null unless it is exactly one JSON value of this schema."""
        text = as_column(text)
        sentinel = F.xxhash64(text).cast("string")
        suffix = F.format_string(f",{self.seal_template}]", sentinel)
        parsed = F.from_json(
            F.concat(F.lit("["), text, suffix),
            f"array<{self.schema}>",
            _STRICT_JSON_OPTIONS,
        )

        def extract_document(pair: Column) -> Column:
            is_valid = (F.size(pair) == 2) & F.get(pair, 1).cast("string").contains(
                sentinel
            )
            return F.when(is_valid, F.get(pair, 0))

        return bind_once(parsed, extract_document)

    def with_parsed(self, df: DataFrame, text_col: str, output_col: str) -> DataFrame:
        """Add the parsed document as a column that downstream filters can use without reparsing.

        Predicate pushdown inlines a regular column's expression into every filter on it. The
        optimizer cannot do this with the output of ``explode``.
        """
        return df.withColumn(output_col, F.explode(F.array(self.parse(text_col))))


# Parse values as variants to distinguish numbers from numeric strings.
FLAT_OBJECT = DocumentType("map<string,variant>", '{"seal":"%s"}')
_ANY_VALUE = DocumentType("string", '"%s"')


def is_json(text: Column | str) -> Column:
    """Check whether the text is exactly one JSON value of any type. Null input returns null."""
    text = as_column(text)
    return _ANY_VALUE.parse(text).isNotNull() | text.rlike(
        r"\A[ \t\r\n]*null[ \t\r\n]*\z"
    )


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    text = as_column(text)
    return text.isNull() | ~text.rlike(r"(?U)\S")


def json_string(variant: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def json_number(variant: Column) -> Column:
    """Return the value if it is a finite JSON number, otherwise null."""
    is_number = F.schema_of_variant(variant).rlike(r"\A(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, finite_or_null(variant.try_cast("double")))
