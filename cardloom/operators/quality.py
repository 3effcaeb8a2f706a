"""Data quality checks of tables against their specs. All findings are reported, never raised."""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, inline, lit, struct

from cardloom.operators.conform import TableSpec
from cardloom.operators.ranges import find_duplicate_candidates

SCHEMA_FINDING = TableSpec(
    dict.fromkeys(
        ("table_name", "column_name", "problem", "expected_type", "actual_type"),
        "string",
    )
)


def check_schema(
    tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]
) -> list[dict]:
    """List every missing table, missing column and type mismatch as ``SCHEMA_FINDING`` records.

    Nullability, extra columns and column order are ignored. No rows are read.
    """
    findings = []
    for table, spec in specs.items():
        if table not in tables:
            findings.append((table, None, "missing_table", None, None))
            continue
        actual_types = dict(tables[table].dtypes)
        for column, expected_type in spec.columns.items():
            if column not in actual_types:
                findings.append((table, column, "missing_column", expected_type, None))
            elif actual_types[column] != expected_type:
                findings.append(
                    (table, column, "wrong_type", expected_type, actual_types[column])
                )
    return [dict(zip(SCHEMA_FINDING.columns, finding)) for finding in findings]


def check_not_null(
    tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]
) -> DataFrame:
    """Count null and empty values in every required column, in one pass per table."""

    def count_missing(column: str) -> Column:
        return struct(
            lit(column).alias("column_name"),
            F.expr("count(1) AS row_count"),
            F.expr(f"count_if(`{column}` IS NULL) AS null_rows"),
            F.expr(f"count_if(string(`{column}`) = '') AS empty_rows"),
        )

    counts = (
        tables[table]
        .agg(array(*map(count_missing, spec.required)).alias("tallies"))
        .select(lit(table).alias("table_name"), inline("tallies"))
        for table, spec in specs.items()
        if spec.required
    )
    return reduce(DataFrame.unionByName, counts).withColumn(
        "passed", F.expr("null_rows + empty_rows = 0")
    )


def check_unique(
    tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]
) -> DataFrame:
    """List every duplicate key, with the parts of a composite key separated by ``|``.

    All tables share a single shuffle of partial counts rather than full rows.
    """
    key_cols = [
        f"part_{i}" for i in range(max(len(spec.key) for spec in specs.values()))
    ]
    key_dfs = (
        tables[table].select(
            lit(table).alias("table_name"),
            *(
                col(column).cast("string").alias(alias)
                for column, alias in zip(spec.key, key_cols)
            ),
        )
        for table, spec in specs.items()
        if spec.key
    )
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), key_dfs)
        .groupBy("table_name", *key_cols)
        .agg(F.count("*").alias("row_count"))
        .where("row_count > 1")
        .select("table_name", concat_ws("|", *key_cols).alias("key_text"), "row_count")
    )


def count_problems(
    tables: Mapping[str, DataFrame],
    specs: Mapping[str, TableSpec],
    conversion_checks: Mapping[str, tuple],
    in_order: Collection[str] = (),
) -> list[dict]:
    """Count missing keys, duplicate keys and conversion failures across all tables in one pass.

    ``conversion_checks`` optionally maps a table to a column and a SQL predicate that is true when
    its conversion failed. Each detected ``problem`` is returned with its ``table_name``, ``columns``
    and count (``found``). Tables listed in ``in_order`` must be read directly from files sorted by
    key; for these, only rows that may have a problem are shuffled.
    """
    key_dfs, count_exprs = [], {}
    for table, spec in specs.items():
        converted_col, failure_predicate = conversion_checks.get(table, (None, "false"))
        key_exprs = [
            f"string({column}) AS part_{index}" for index, column in enumerate(spec.key)
        ]
        df = tables[table].selectExpr(*spec.key, f"{failure_predicate} AS failed")
        if table in in_order:
            missing_predicates = (
                f"ifnull(string({column}), '') = ''" for column in spec.required
            )
            df = find_duplicate_candidates(
                df, spec.key, also=" OR ".join(["failed", *missing_predicates])
            )
        key_dfs.append(df.selectExpr(f"'{table}' AS name", *key_exprs, "failed"))
        count_exprs[table, "repeated_keys", ", ".join(spec.key)] = "int(rows > 1)"
        for column in spec.required:
            index = spec.key.index(column)
            count_exprs[table, "missing_keys", column] = (
                f"if(part_{index} <> '', 0, rows)"
            )
        count_exprs[table, "failed_values", converted_col] = "failed"
    all_keys = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), key_dfs)
    totals = (
        all_keys.groupBy(*all_keys.drop("failed").columns)
        .agg(F.expr("count(*) AS rows"), F.expr("count_if(failed) AS failed"))
        .selectExpr(
            *(
                f"sum(if(name = '{check[0]}', {expr}, 0))"
                for check, expr in count_exprs.items()
            )
        )
    )
    return [
        {"table_name": table, "problem": problem, "columns": columns, "found": count}
        for (table, problem, columns), count in zip(count_exprs, totals.first())
        if count
    ]
