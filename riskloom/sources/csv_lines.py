"""Validate CSV files ingested as a table of lines: ``(file_name, line_no, line_text)``.

Line 1 of each file is its header and no record spans lines, so each line is validated
independently, regardless of skew in file sizes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.csv_text import parse_as, split_fields, unless_missing
from riskloom.functions.sql import to_select_exprs, to_aliased_columns, quoted
from riskloom.lending import APPLICANT_KEY

# Schema of an incoming application file, in column order.
APPLICATION_FILE_SCHEMA = """
    sk_id_curr bigint, name_contract_type string, code_gender string, flag_own_car string,
    cnt_children int, amt_income_total double, amt_credit double, amt_annuity double,
    days_birth int, days_employed int, employer_name string, occupation_type string"""


def parse_lines(
    lines: DataFrame, schema: str = APPLICATION_FILE_SCHEMA, key: str = APPLICANT_KEY
) -> DataFrame:
    """Parse each record into a validation ``outcome`` and, if that is 'ok', its typed values.

    The other outcomes, in order of precedence, are 'bad_shape' (malformed quoting or too many
    fields), 'bad_number' (a field that does not parse as its declared type) and 'no_id'. Missing
    trailing fields are null.
    """
    types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    raw_cols = {name: f"_text_{position}" for position, name in enumerate(types)}
    field_exprs = {
        raw_cols[name]: unless_missing(f"get(_fields, {position})")
        for position, name in enumerate(types)
    }
    parse_failed = " OR ".join(
        f"{raw_cols[name]} IS NOT NULL AND {quoted(name)} IS NULL" for name in types
    )
    outcome_expr = f"""
        CASE WHEN _fields IS NULL OR size(_fields) > {len(types)} THEN 'bad_shape'
             WHEN {parse_failed} THEN 'bad_number'
             WHEN {quoted(key)} IS NULL THEN 'no_id'
             ELSE 'ok' END"""
    output_exprs = {name: f"IF(outcome = 'ok', {quoted(name)}, NULL)" for name in types}
    return (
        _filter_data_lines(lines)
        .selectExpr(
            "file_name",
            "line_no",
            "line_text",
            f"{split_fields('line_text')} AS _fields",
        )
        .selectExpr("*", *to_select_exprs(field_exprs))
        .selectExpr(
            "*",
            *to_select_exprs(
                {name: parse_as(raw_cols[name], types[name]) for name in types}
            ),
        )
        .selectExpr("*", f"{outcome_expr} AS outcome")
        .selectExpr(
            "file_name",
            "line_no",
            "line_text",
            "outcome",
            *to_select_exprs(output_exprs),
        )
    )


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Infer the column types of each file independently.

    An integer column with missing values is inferred as 'double', as in dataframe libraries without
    nullable integers. Malformed lines and lines wider than their header are ignored. Field counts are
    aggregated by line width before the join to the header, so the join sees only a few rows per file.
    """
    fields_expr = split_fields("line_text")
    header_df = (
        lines.where("line_no = 1")
        .selectExpr("file_name", f"{fields_expr} AS names")
        .selectExpr(
            "file_name",
            "size(names) AS header_width",
            "posexplode(names) AS (slot, column_name)",
        )
    )
    counts_df = (
        _filter_data_lines(lines)
        .selectExpr("file_name", f"{fields_expr} AS fields")
        .selectExpr(
            "file_name",
            "size(fields) AS width",
            "posexplode_outer(fields) AS (slot, raw)",
        )
        .selectExpr("file_name", "width", "slot", f"{unless_missing('raw')} AS field")
        .groupBy("file_name", "slot", "width")
        .agg(
            *to_aliased_columns(
                {
                    "n_lines": "count(*)",
                    "n_present": "count(field)",
                    "n_integers": f"count({parse_as('field', 'bigint')})",
                    "n_numbers": f"count({parse_as('field', 'double')})",
                }
            )
        )
    )
    valid_count_exprs = {
        name: f"coalesce(sum({name}) FILTER (WHERE width <= header_width), 0)"
        for name in ("n_lines", "n_present", "n_integers", "n_numbers")
    }
    return (
        header_df.join(counts_df, ["file_name", "slot"], "left")
        .groupBy("file_name", "slot", "column_name")
        .agg(*to_aliased_columns(valid_count_exprs))
        .withColumn("n_records", F.expr("max(n_lines) OVER (PARTITION BY file_name)"))
        .selectExpr(
            "file_name",
            "slot + 1 AS column_no",
            "column_name",
            """CASE WHEN n_records > 0 AND n_integers = n_records THEN 'bigint'
                    WHEN n_numbers = n_present THEN 'double'
                    ELSE 'string' END AS inferred_type""",
            "n_present",
            "n_records - n_present AS n_missing",
        )
    )


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines and empty lines.

    Parsing costs far more than reading, so an input with fewer partitions than cores is
    repartitioned first. Larger inputs are not shuffled.
    """
    records = lines.where("line_no != 1 AND line_text != ''")
    num_cores = lines.sparkSession.sparkContext.defaultParallelism
    return (
        records.repartition(num_cores)
        if records.rdd.getNumPartitions() < num_cores
        else records
    )
