"""Parse CSV and JSON feed files into typed bars, resolving columns separately for each file.

Spark's file readers apply one schema to all files and drop or null out individual bad records. A
feed file must load completely or not at all, so files are parsed from a string column: the parsers
return one row per record with any error in the ``problem`` column, and any error rejects the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    floor,
    from_json,
    get,
    isnull,
    length,
    lit,
    map_contains_key,
    map_keys,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from candlemill.functions.columns import evaluate_once
from candlemill.functions.dates import parse_date
from candlemill.functions.numeric import truncate_to_long
from candlemill.schemas import (
    BARS,
    INT,
    LONG,
    MEASURE_COLUMNS,
    REQUIRED_COLUMNS,
    STRING,
    schema,
)

FEED_RECORDS = schema(
    *schema(file_id=LONG, record_no=INT), *BARS, sector=STRING, source=STRING
)
REJECTED_FILES = schema(file_id=LONG, file_name=STRING, reason=STRING, file_text=STRING)

_FIELDS = (*REQUIRED_COLUMNS, "sector", "source")
_DECIMAL_NUMBER = r"^[+-]?(\d++\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
_CSV_FIELD = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_RECORDS_PER_CHUNK = 4096


def _split_csv_lines(text: Column) -> Column:
    return array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")


def _parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quotes are unbalanced."""

    def unquote(field: Column) -> Column:
        inner = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), inner).otherwise(field)

    terminated_line = concat(line, lit(","))
    fields = regexp_extract_all(terminated_line, lit(rf"\G({_CSV_FIELD}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated_line.rlike(rf"^(?:(?:{_CSV_FIELD}),)*+\z"),
        transform(fields, unquote),
    )


def _parse_json_objects(text: Column) -> Column:
    """Parse a JSON array of objects into string maps, or return null for any other input.

    Spark's parser ignores whatever follows the first value. Parsing the text as the first of two
    array elements, followed by a sentinel, makes trailing characters an error.
    """
    wrapped = concat(lit("["), text, lit(',[{"end of file": 0}]]'))
    parsed = from_json(wrapped, "array<array<map<string, string>>>", _STRICT_JSON)

    def extract_objects(arrays: Column) -> Column:
        objects = get(arrays, 0)
        sentinel = get(get(arrays, 1), 0)
        is_complete = (size(arrays) == 2) & map_contains_key(sentinel, "end of file")
        return when(is_complete & ~exists(objects, isnull), objects)

    return evaluate_once(parsed, extract_objects)


def _missing_columns(column_names: Column) -> Column:
    return array_except(lit(list(REQUIRED_COLUMNS)), column_names)


def _missing_columns_error(column_names: Column) -> Column:
    """Return an error message listing the missing required columns, or null if there are none."""
    missing = _missing_columns(column_names)
    return when(size(missing) > 0, concat(lit("lacks "), array_join(missing, ", ")))


def check_columns(files: DataFrame) -> DataFrame:
    """Return each file's distinct column count and missing required columns, by exact name."""
    text = col("file_text")
    file_format = col("file_format")
    header = regexp_extract(text, r"(?s)^(?:\r?\n)*+(.*?)(?:\r?\n|\z)", 1)
    # If the header is truncated inside quotes, close them to recover the preceding column names.
    csv_columns = coalesce(
        _parse_csv_fields(header), _parse_csv_fields(concat(header, lit('?"')))
    )
    column_names = when((file_format == "csv") & (header != ""), csv_columns).when(
        file_format == "json", flatten(transform(_parse_json_objects(text), map_keys))
    )
    columns_df = files.select(
        "file_id", array_distinct(coalesce(column_names, array())).alias("names")
    )
    missing = _missing_columns(col("names"))
    return columns_df.select(
        "file_id",
        size("names").alias("column_count"),
        missing.alias("missing_columns"),
        (size(missing) == 0).alias("passed"),
    )


def _explode_records(files: DataFrame) -> DataFrame:
    """Explode ``records`` into ``record`` and ``record_no``, both null for an empty file.

    Repartitioning spreads a very large file across tasks. The shuffle costs far less than the
    casts that follow.
    """
    return (
        files.select("*", posexplode_outer("records").alias("position", "record"))
        .drop("records")
        .withColumn("record_no", col("position") + 1)
        .repartition("file_id", floor(col("position") / _RECORDS_PER_CHUNK))
    )


def _cast_records(records_df: DataFrame) -> DataFrame:
    """Cast string fields to their target types, reporting cast failures in ``problem``."""

    def parse_number(name: str) -> Column:
        text = when(col(name).rlike(_DECIMAL_NUMBER), col(name))
        return truncate_to_long(text) if name == "volume" else text.try_cast("double")

    casts = {"date": parse_date("date")} | {
        name: parse_number(name) for name in MEASURE_COLUMNS
    }
    typed_df = records_df.withColumns(
        {f"typed_{name}": value for name, value in casts.items()}
    )
    cast_errors = (
        when(col(f"typed_{name}").isNull(), concat(lit(f"invalid {name}: "), col(name)))
        for name in casts
    )
    return typed_df.select(
        "file_id",
        "record_no",
        *(
            col(f"typed_{name}" if name in casts else name).alias(name)
            for name in _FIELDS
        ),
        coalesce("problem", *cast_errors).alias("problem"),
    )


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Parse CSV files into records. A file with none yields one row with a null ``record_no``."""
    lines_df = (
        files.filter(col("file_format") == "csv")
        .select("file_id", _split_csv_lines(col("file_text")).alias("lines"))
        .withColumn("header", _parse_csv_fields(get("lines", 0)))
    )
    header = col("header")
    layout_df = lines_df.select(
        "file_id",
        F.slice("lines", 2, size("lines")).alias("records"),
        size(header).alias("width"),
        struct(*(array_position(header, name).alias(name) for name in _FIELDS)).alias(
            "places"
        ),
        when(header.isNull(), "has no header")
        .otherwise(_missing_columns_error(header))
        .alias("file_problem"),
    )
    records_df = _explode_records(layout_df).withColumn(
        "fields", _parse_csv_fields(col("record"))
    )

    fields = col("fields")
    is_malformed = col("record").isNotNull() & ~array_size(fields).eqNullSafe(
        col("width")
    )

    def extract_field(name: str) -> Column:
        return nullif(get(fields, col("places")[name].cast("int") - 1), lit("")).alias(
            name
        )

    return _cast_records(
        records_df.select(
            "file_id",
            "record_no",
            *map(extract_field, _FIELDS),
            coalesce(
                "file_problem", when(is_malformed, "does not fit the header")
            ).alias("problem"),
        )
    )


def parse_json_files(files: DataFrame) -> DataFrame:
    """Parse JSON files into records. A file with none yields one row with a null ``record_no``."""
    # String maps show which keys are present. Only known fields are typed; others can hold anything.
    variant_schema = (
        f"array<struct<{', '.join(f'{name}: variant' for name in _FIELDS)}>>"
    )
    zipped_records = arrays_zip(
        _parse_json_objects(col("file_text")).alias("texts"),
        from_json("file_text", variant_schema, _STRICT_JSON).alias("values"),
    )
    parsed_df = files.filter(col("file_format") == "json").select(
        "file_id", zipped_records.alias("records")
    )
    raw_fields = col("record.texts")
    record = col("record.values")
    records_df = _explode_records(
        parsed_df.withColumn("is_broken", col("records").isNull())
    )
    literals_df = records_df.withColumns(
        {f"json_{name}": to_json(record[name]) for name in _FIELDS}
    )

    def extract_field(name: str) -> Column:
        """Decode strings, but keep measures as JSON literals so quoted numbers fail the cast."""
        if name in MEASURE_COLUMNS:
            return nullif(col(f"json_{name}"), lit("null")).alias(name)
        return record[name].cast("string").alias(name)

    def check_readable(name: str) -> Column:
        return when(
            raw_fields[name].isNotNull() & record[name].isNull(),
            f"{name} cannot be read",
        )

    def check_string_type(name: str) -> Column:
        literal = col(f"json_{name}")
        return when(
            ~literal.startswith('"') & (literal != "null"), f"{name} is no string"
        )

    return _cast_records(
        literals_df.select(
            "file_id",
            "record_no",
            *map(extract_field, _FIELDS),
            coalesce(
                when(col("is_broken"), "is no complete array of objects"),
                _missing_columns_error(map_keys(raw_fields)),
                *map(check_readable, _FIELDS),
                *(
                    check_string_type(name)
                    for name in _FIELDS
                    if name not in MEASURE_COLUMNS
                ),
            ).alias("problem"),
        )
    )


def rejected_files(files: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return the files that have errors, with their text and the first error as ``reason``."""
    first_error = F.min(struct("record_no", "problem"))
    record_prefix = concat(
        lit("record "), first_error["record_no"].cast("string"), lit(":")
    )
    reasons_df = (
        records_df.filter(col("problem").isNotNull())
        .groupBy("file_id")
        .agg(concat_ws(" ", record_prefix, first_error["problem"]).alias("reason"))
    )
    return files.join(reasons_df, "file_id").select(*REJECTED_FILES.names)


def filter_accepted_records(records_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the records of all files that were not rejected."""
    non_empty_df = records_df.filter(col("record_no").isNotNull())
    return non_empty_df.join(rejected_df, "file_id", "left_anti").select(
        *FEED_RECORDS.names
    )
