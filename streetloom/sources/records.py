"""Parse the lines of feed files into numbered, validated and typed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    bool_and,
    collect_list,
    concat,
    count,
    create_map,
    expr,
    get,
    lit,
    size,
    sort_array,
    struct,
    substring_index,
    when,
    zip_with,
)

from streetloom.functions.fields import (
    is_type_mismatch,
    cast_field,
    has_unclosed_quote,
    split_fields,
)
from streetloom.operators.ordering import scan
from streetloom.operators.skew import Groups
from streetloom.runtime import materialize_and_count
from streetloom.sources.schemas import Schema, Schemas

FILE_KEY = ("feed_name", "file_path")

_FILE_COLUMNS = (*FILE_KEY, "table_name")
_SPLIT_KEY = [*_FILE_COLUMNS, "split"]
_STRIP_TRAILING_CR = r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"


def table_name(file_path: Column) -> Column:
    """Extract the table name from a file path, or return null if the path does not end in ``.txt``."""
    return when(
        file_path.endswith(".txt"),
        substring_index(substring_index(file_path, "/", -1), ".", 1),
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Build ``(feed_name, file_path, table_name, record_no, record)`` rows from materialized feed file lines.

    The header is record 0. Quoted fields may contain line breaks, which normally makes a CSV file unsplittable.
    Here files are split as plain text. Most have one record per line, so per-split counts are enough to number
    the records without a sort. The remaining files are handled by :func:`_join_continued_lines`.
    """
    file_window = Window.partitionBy(*FILE_KEY)
    line = F.col("line")
    splits, n_irregular = materialize_and_count(
        lines.groupBy(*_SPLIT_KEY)
        .agg(
            count("*").alias("n"),
            bool_and(~has_unclosed_quote(line) & ~line.isin("", "\r")).alias(
                "is_regular"
            ),
        )
        .select(
            *_SPLIT_KEY,
            (F.sum("n").over(file_window.orderBy("split")) - F.col("n")).alias("shift"),
            bool_and("is_regular").over(file_window).alias("is_regular"),
        ),
        ~F.col("is_regular"),
    )
    numbered = lines.join(splits, _SPLIT_KEY).selectExpr(
        *_FILE_COLUMNS, "line_no + shift AS line_no", "line", "is_regular"
    )
    records = numbered.filter("is_regular").selectExpr(
        *_FILE_COLUMNS, "line_no AS record_no", f"{_STRIP_TRAILING_CR} AS record"
    )
    return (
        records.unionByName(_join_continued_lines(numbered.filter("NOT is_regular")))
        if n_irregular
        else records
    )


def declared_columns(schemas: Schemas) -> Column:
    """Look up the schema for each row's ``table_name`` as an array of ``(name, kind, max_length)`` structs."""

    def schema_to_sql(schema: Schema) -> str:
        fields = (
            f"struct('{name}' AS name, '{kind}' AS kind, int({'NULL' if max_len is None else max_len}) AS max_length)"
            for name, kind, max_len in schema
        )
        return f"array({', '.join(fields)})"

    map_args = (
        col
        for table, schema in schemas.items()
        for col in (lit(table), expr(schema_to_sql(schema)))
    )
    return create_map(*map_args)[F.col("table_name")]


def validate_records(records: DataFrame, schemas: Schemas) -> DataFrame:
    """Validate non-header records. Valid rows get ``fields``; invalid rows get the raw ``record`` and a ``reason``.

    The reason is ``field_count`` if the number of fields is wrong. Otherwise it describes the first invalid field,
    named in ``column_name``, and is either ``length`` or the field's expected type.
    """

    def check_field(field: Column, column_spec: Column) -> Column:
        return when(
            is_type_mismatch(field, column_spec["kind"], column_spec["max_length"]),
            column_spec,
        )

    count_matches = size("fields") == size("declared")
    kind = F.col("fault.kind")
    return (
        records.filter("record_no > 0")
        .withColumns(
            {
                "fields": split_fields(F.col("record")),
                "declared": declared_columns(schemas),
            }
        )
        .withColumn(
            "fault",
            when(
                count_matches,
                get(array_compact(zip_with("fields", "declared", check_field)), 0),
            ),
        )
        .withColumn(
            "reason",
            when(~count_matches, "field_count")
            .when(kind == "text", "length")
            .otherwise(kind),
        )
        .selectExpr(
            *_FILE_COLUMNS,
            "record_no",
            "reason",
            "fault.name AS column_name",
            "if(reason IS NULL, fields, NULL) AS fields",
            "if(reason IS NULL, NULL, record) AS record",
        )
    )


def get_valid_rows(validated: DataFrame, table: str, schema: Schema) -> DataFrame:
    """Return one table's valid records as ``feed_name`` and ``file_path`` followed by the typed schema columns."""
    columns = (
        cast_field(F.col("fields")[i], field.kind).alias(field.name)
        for i, field in enumerate(schema)
    )
    return validated.filter(
        (F.col("table_name") == table) & F.col("reason").isNull()
    ).select(*FILE_KEY, *columns)


def get_invalid_records(validated: DataFrame) -> DataFrame:
    """Return the invalid records with their source location, rejection reason and raw text."""
    return validated.filter("reason IS NOT NULL").drop("fields")


def _join_continued_lines(lines: DataFrame) -> DataFrame:
    """Append lines that start inside a quoted field to the previous record, and skip empty lines outside quotes.

    Each line either resets the quote state to a fixed value, preserves it or toggles it. The state at the start of
    a line can therefore be derived from the most recent reset and the number of toggles since.
    """
    file_groups = Groups(lines, FILE_KEY)
    line_variants = {"if_outside": F.col("line"), "if_inside": concat(lit('"'), "line")}
    flagged = lines.withColumns(
        {
            name: has_unclosed_quote(text).cast("int")
            for name, text in line_variants.items()
        }
    )
    with_toggles = scan(
        flagged,
        file_groups,
        ["line_no"],
        totals={"turns": expr("int(if_outside > if_inside)")},
    )
    reset_state = expr("if(if_outside = if_inside, if_outside + turns, NULL)")
    record_lines = (
        scan(with_toggles, file_groups, ["line_no"], previous={"settled": reset_state})
        .withColumn("starts", expr("1 - (coalesce(settled, 0) + turns) % 2"))
        .filter(r"starts = 0 OR line NOT IN ('', '\r')")
    )
    text = expr(
        f"if(if(starts = 1, if_outside, if_inside) = 0, {_STRIP_TRAILING_CR}, line) AS text"
    )
    return (
        scan(
            record_lines,
            file_groups,
            ["line_no"],
            totals={"starts_before": F.col("starts")},
        )
        .groupBy(*_FILE_COLUMNS, expr("starts_before + starts - 1 AS record_no"))
        .agg(
            array_join(
                sort_array(collect_list(struct("line_no", text)))["text"], "\n"
            ).alias("record")
        )
    )
