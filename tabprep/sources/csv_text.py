"""Comma-separated text, parsed with Spark expressions.

Two entry points:

* ``parse_csv_lines`` types the lines of delivered CSV files that arrive as
  rows of text (one row per physical line). Every check is a built-in
  expression, so parsing is a projection that runs wherever the lines are.
* ``read_csv`` reads CSV files with a header through Spark's reader, treating
  the usual missing-value tokens as null and casting to a schema.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tabprep.sources.csv_records import csv_records

# Text that means "missing" in a field, as in pandas' default reader; the empty
# field is missing too. Quoting a token does not make it a value.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Stands for a comma between fields; a noncharacter that text never holds.
FIELD_END = "\uffff"
INTEGER_TEXT = "^\\s*[+-]?[0-9]+\\s*$"
DECIMAL_TEXT = "^\\s*[+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?\\s*$"
BYTE_ORDER_MARK = "\ufeff"

REASON_UNCLOSED_QUOTE = "unclosed_quote"
REASON_FIELD_COUNT = "field_count"
REASON_BAD_NUMBER = "bad_number"


@dataclass(frozen=True)
class CsvField:
    """A header name, the output column it fills and its type: long, double or string."""

    header: str
    column: str
    kind: str = "string"


# Fields of a passenger manifest file; Survived is absent from unlabeled files.
PASSENGER_CSV_FIELDS = (
    CsvField("PassengerId", "passenger_id", "long"),
    CsvField("Survived", "survived", "long"),
    CsvField("Pclass", "pclass", "long"),
    CsvField("Name", "name"),
    CsvField("Sex", "sex"),
    CsvField("Age", "age", "double"),
    CsvField("SibSp", "sibsp", "long"),
    CsvField("Parch", "parch", "long"),
    CsvField("Ticket", "ticket"),
    CsvField("Fare", "fare", "double"),
    CsvField("Cabin", "cabin"),
    CsvField("Embarked", "embarked"),
)


def strip_line_end(c: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(c, "\r$", "")


def header_names(header: Column) -> Column:
    """Field names of a header line, without a byte-order mark or line end."""
    cleaned = F.regexp_replace(strip_line_end(header), "^" + BYTE_ORDER_MARK, "")
    return F.transform(_fields(F.split(cleaned, '"', -1)), _unquote)


# Lines are cut at their quotes: the pieces at even places stand outside quotes,
# those at odd places inside. Both checks below go through the pieces once, so
# the time grows with the line's length whatever it holds.


def _quotes_closed(pieces: Column) -> Column:
    """Whether every field is either free of quotes or quoted as a whole, inner quotes doubled.

    Text outside quotes must then start at a comma or the line's start and end at
    a comma or the line's end; an empty piece between two quotes is a doubled one.
    """
    last = F.size(pieces) - 1
    bad = F.filter(
        pieces,
        lambda x, i: (i % 2 == 0)
        & (x != "")
        & (((i > 0) & ~x.startswith(",")) | ((i < last) & ~x.endswith(","))),
    )
    return (last % 2 == 0) & (F.size(bad) == 0)


def _fields(pieces: Column) -> Column:
    """The line's fields, quotes kept: it is cut at the commas outside quotes."""
    marked = F.transform(
        pieces, lambda x, i: F.when(i % 2 == 0, F.replace(x, F.lit(","), F.lit(FIELD_END))).otherwise(x)
    )
    return F.split(F.array_join(marked, '"'), FIELD_END, -1)


def _unquote(v: Column) -> Column:
    quoted = v.startswith('"') & v.endswith('"') & (F.length(v) >= 2)
    inner = F.substring(v, F.lit(2), F.length(v) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(v)


def _missing_to_null(v: Column) -> Column:
    return F.when(~v.isin(*MISSING_TOKENS), v)


def parse_csv_lines(
    lines: DataFrame,
    fields: Sequence[CsvField] = PASSENGER_CSV_FIELDS,
    line_col: str = "line",
    header_col: str = "header",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Type CSV data lines against their file's header.

    ``lines`` holds one data line per row in ``line_col`` and its file's header
    line in ``header_col``. Fields are matched to ``fields`` by header name, so
    a file may omit a field (it comes back null) or order them differently.

    Returns ``keep`` columns, then ``valid``, ``reason`` and one typed column per
    field. ``reason`` is the first failing check: an unclosed quote, a field
    count that differs from the header's, or an integer or decimal field that
    is neither a number nor a missing token.
    """
    # Each step is its own projection so that the split arrays are computed
    # once per line, not once per field that reads them.
    pieces = F.split(strip_line_end(F.col(line_col)), '"', -1)
    step0 = lines.select(*keep, pieces.alias("__pieces"), header_names(F.col(header_col)).alias("__names"))
    step1 = step0.select(
        *keep,
        _quotes_closed(F.col("__pieces")).alias("__closed"),
        "__names",
        _fields(F.col("__pieces")).alias("__raw"),
    )
    step2 = step1.select(
        *keep,
        "__closed",
        # A line whose delivery has no header line cannot match a field count.
        F.coalesce(F.array_size("__raw") == F.array_size("__names"), F.lit(False)).alias("__count_ok"),
        *[F.array_position("__names", F.lit(f.header)).cast("int").alias(f"__pos_{i}") for i, f in enumerate(fields)],
        F.transform("__raw", lambda v: _missing_to_null(_unquote(v))).alias("__values"),
    )
    step3 = step2.select(
        *keep,
        "__closed",
        "__count_ok",
        *[
            F.when(F.col(f"__pos_{i}") > 0, F.try_element_at("__values", F.col(f"__pos_{i}"))).alias(f"__t{i}")
            for i in range(len(fields))
        ],
    )

    typed: dict[str, Column] = {}
    number_checks: list[Column] = []
    for i, field in enumerate(fields):
        text = F.col(f"__t{i}")
        if field.kind == "long":
            value = F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast("long"))
        elif field.kind == "double":
            value = F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))
        else:
            value = text
        typed[field.column] = value
        if field.kind in ("long", "double"):
            number_checks.append(text.isNull() | F.col(field.column).isNotNull())

    number_texts = [f"__t{i}" for i, f in enumerate(fields) if f.kind in ("long", "double")]
    step4 = step3.select(
        *keep, "__closed", "__count_ok", *number_texts, *[c.alias(n) for n, c in typed.items()]
    )
    numbers_ok = F.lit(True)
    for check in number_checks:
        numbers_ok = numbers_ok & check
    reason = (
        F.when(~F.col("__closed"), F.lit(REASON_UNCLOSED_QUOTE))
        .when(~F.col("__count_ok"), F.lit(REASON_FIELD_COUNT))
        .when(~numbers_ok, F.lit(REASON_BAD_NUMBER))
    )
    staged = step4.select(*keep, reason.alias("reason"), *typed)
    return staged.select(
        *keep,
        F.col("reason").isNull().alias("valid"),
        "reason",
        *[
            F.when(F.col("reason").isNull(), F.col(n)).alias(n)
            for n in typed
        ],
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    line_breaks: bool = True,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read header-bearing CSV files: doubled quotes, missing tokens as null.

    Fields are read as text, tokens in ``missing_tokens`` become null, and the
    result is cast to ``schema`` (matched by header name); a value that does not
    fit its column's type is an error. Without a schema, each column gets the
    narrowest of long, double and string that keeps every present value, found
    in one aggregate: whole numbers beyond 64 bits stay text.

    Quoted fields may hold line breaks, and large files are still split across
    tasks (see ``csv_records``). Each file's fields are matched by its own header;
    a field that a file lacks is null there. A record with an unclosed quote or
    with more or fewer fields than its header is an error. If no quoted field holds
    a line break, ``line_breaks=False`` reads faster with Spark's own reader,
    which takes the names from one header and fills short records with nulls.
    """
    if line_breaks:
        text = _text_columns(csv_records(spark, {path: encoding}))
    else:
        text = (
            spark.read.option("header", True)
            .option("escape", '"')
            .option("encoding", encoding)
            .option("inferSchema", False)
            .csv(path)
        )
    tokens = list(missing_tokens)
    cleaned = text.select(
        *[F.when(~F.col(f"`{c}`").isin(*tokens), F.col(f"`{c}`")).alias(c) for c in text.columns]
    )
    if schema is None:
        schema = infer_schema(cleaned)
    by_name = {f.name: f for f in schema.fields}
    out = []
    for c in cleaned.columns:
        field = by_name.get(c, StructField(c, StringType()))
        col = F.col(f"`{c}`")
        if not isinstance(field.dataType, StringType):
            typed = F.trim(col).try_cast(field.dataType)
            problem = F.concat(F.lit(f"column {c} cannot hold: "), col)
            col = F.when(col.isNotNull() & typed.isNull(), F.raise_error(problem)).otherwise(typed)
        out.append(col.alias(c))
    return cleaned.select(*out)


def _text_columns(records: DataFrame) -> DataFrame:
    """One text column per header name, in the order in which sorted headers first give them."""
    # Files of one kind share a few headers, however many files there are.
    headers = records.select(header_names(F.col("header")).alias("names")).distinct().collect()
    names = list(dict.fromkeys(n for row in sorted(headers) for n in row.names))
    pieces = F.split(strip_line_end(F.col("record")), '"', -1)
    split = records.select("record", header_names(F.col("header")).alias("names"), pieces.alias("pieces")).select(
        "record", "names", _quotes_closed(F.col("pieces")).alias("closed"), _fields(F.col("pieces")).alias("fields")
    )
    fits = F.col("closed") & (F.size("fields") == F.size("names"))
    problem = F.concat(F.lit("record does not match its header: "), F.substring("record", 1, 200))
    checked = split.select(
        F.when(fits, F.map_from_arrays("names", F.transform("fields", _unquote))).otherwise(F.raise_error(problem)).alias("values")
    )
    return checked.select(*[F.col("values")[n].alias(n) for n in names])


def infer_schema(text: DataFrame) -> StructType:
    """Narrowest type per text column that keeps every value.

    Long if all are integers of at most 64 bits, string if some integer is
    larger, double if all are numbers, else string.
    """
    aggs = []
    for c in text.columns:
        col = F.col(f"`{c}`")
        aggs.append(F.bool_and(col.isNull() | col.rlike(INTEGER_TEXT)).alias(f"{c}__long"))
        fits = F.trim(col).try_cast("long").isNotNull()
        aggs.append(F.bool_and(col.isNull() | ~col.rlike(INTEGER_TEXT) | fits).alias(f"{c}__fits"))
        aggs.append(F.bool_and(col.isNull() | col.rlike(DECIMAL_TEXT)).alias(f"{c}__double"))
    row = text.agg(*aggs).first()
    fields = []
    for c in text.columns:
        if not row[f"{c}__fits"]:
            kind = "string"
        elif row[f"{c}__long"]:
            kind = "long"
        elif row[f"{c}__double"]:
            kind = "double"
        else:
            kind = "string"
        fields.append(StructField(c, {"long": LongType(), "double": DoubleType()}.get(kind, StringType())))
    return StructType(fields)
