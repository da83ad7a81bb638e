"""Report writers.

Each writes part files in parallel to ``<output_path>/result``, overwriting any previous report and leaving the rest of
the output path untouched. Sorted reports are globally ordered when their part files are read in file name order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from affinity.functions.expressions import named


def write_csv(
    df: DataFrame,
    output_path: str,
    columns: Sequence[str],
    order_by: Sequence[str] = (),
    folder: str = "result",
    quoted: bool = False,
) -> None:
    """Write the given columns as CSV, with a header in each part file. Whitespace in values is preserved.

    Values are unquoted by default, as ``lines.parse_csv_lines`` expects. Set ``quoted`` if they may contain commas or
    line breaks, as values read from JSON can.
    """
    ordered_df = df.orderBy(*order_by) if order_by else df
    _csv_writer(ordered_df.select(*columns), quoted).csv(
        f"{output_path}/{folder}", mode="overwrite", header=True
    )


def write_csv_folders(
    df: DataFrame, path: str, by: str, where: str | None = None
) -> None:
    """Overwrite ``path`` with unquoted CSV, partitioned into one ``<by>=<value>`` directory per column value.

    Only rows matching the SQL condition ``where`` are written. Partitions with no matching rows still get a header.
    """
    data_columns = [name for name in df.columns if name != by]
    # Rebalancing writes each small partition as one file and splits large ones across multiple tasks.
    writer = _csv_writer(df.where(where or "true").hint("rebalance", by)).option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(by).csv(path, mode="overwrite", header=True)
    if where:
        empty_partitions_df = (
            df.groupBy(by).agg(*named(rows=f"count_if({where})")).where("rows = 0")
        )
        headers_df = empty_partitions_df.select(
            by, *named(**{name: f"'{name}'" for name in data_columns})
        )
        _csv_writer(headers_df).partitionBy(by).csv(path, mode="append")


def _csv_writer(df: DataFrame, quoted: bool = False) -> DataFrameWriter:
    # Spark quotes a value starting with the comment character even when quoting is disabled, so set that character
    # to a comma, which no unquoted value starts with.
    dialect = (
        {"escape": '"'}
        if quoted
        else {"quote": "", "escapeQuotes": False, "comment": ","}
    )
    return df.write.options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **dialect
    )


def write_table(df: DataFrame, output_path: str, folder: str = "result") -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads it back."""
    df.write.parquet(f"{output_path}/{folder}", mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(f"{output_path}/{folder}")


def write_json_report(summary_df: DataFrame, output_path: str) -> None:
    """Write the single ``review_summary`` row as a JSON object whose top-k lists hold ``{id, count}`` entries."""

    def build_top_k_sql(kind: str) -> str:
        return f"zip_with(top_{kind}_ids, top_{kind}_counts, (id, n) -> named_struct('id', id, 'count', n))"

    summary_df.selectExpr(
        "useful_count",
        "five_star_count AS `5_stars_rating`",
        "longest_characters",
        "distinct_users",
        f"{build_top_k_sql('user')} AS top_20_users",
        "distinct_businesses AS distinct_business",
        f"{build_top_k_sql('business')} AS top20_business",
    ).write.json(f"{output_path}/result", mode="overwrite", ignoreNullFields=False)


def write_itemset_report(
    candidates_df: DataFrame, frequent_df: DataFrame, output_path: str
) -> None:
    """Write the sections ``Candidates:`` and ``Frequent Itemsets:``, one ``('a', 'b')`` per line, by size, then ids."""

    def build_section(number: int, title: str, itemsets_df: DataFrame) -> DataFrame:
        heading_df = itemsets_df.sparkSession.range(1, numPartitions=1).selectExpr(
            f"{number}", "0", "NULL", f"'{title}'"
        )
        line_expr = f"concat('(', {_quote_ids('itemset')}, ')') AS line"
        return itemsets_df.selectExpr(
            f"{number} AS section", "size(itemset) AS size", "itemset", line_expr
        ).union(heading_df)

    report_df = build_section(1, "Candidates:", candidates_df).union(
        build_section(2, "Frequent Itemsets:", frequent_df)
    )
    _write_lines(report_df.orderBy("section", "size", "itemset"), "line", output_path)


def write_edge_scores(scores_df: DataFrame, output_path: str) -> None:
    """Write one line ``('a', 'b'), score`` per edge, in ``position`` order."""
    line_expr = f"concat('(', {_quote_ids('array(src, dst)')}, '), ', betweenness)"
    _write_lines(scores_df.orderBy("position"), line_expr, output_path)


def write_communities(communities_df: DataFrame, output_path: str) -> None:
    """Write one line ``'a', 'b', ...`` per community, in ``position`` order."""
    _write_lines(communities_df.orderBy("position"), _quote_ids("members"), output_path)


def _quote_ids(ids_expr: str) -> str:
    """Build SQL that formats an array of ids as ``'a', 'b'``, backslash-escaping single quotes and backslashes."""
    escaped_id = r"""replace(replace(string(id), "\\", "\\\\"), "'", "\\'")"""
    return f"""array_join(transform({ids_expr}, id -> concat("'", {escaped_id}, "'")), ', ')"""


def _write_lines(df: DataFrame, line_expr: str, output_path: str) -> None:
    df.selectExpr(line_expr).write.mode("overwrite").text(f"{output_path}/result")
