"""Encode categorical columns consistently across tables.

Strings are matched exactly and sorted by code point. An empty string is a category; null is not.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import union_all
from riskloom.functions.sql import (
    to_select_exprs,
    literal,
    literal_array,
    to_aliased_columns,
    quoted,
)
from riskloom.operators.ordering import number_rows
from riskloom.operators.segments import category_counts
from riskloom.sources.storage import materialize, read_json, write_json
from riskloom.sources.tables import read_table, create_local_dataframe, write_table

NULL_CODE = -1
MAX_LEVELS = 10_000

# Vocabularies with up to this many levels are inlined as a map literal, which avoids a join.
INLINE_LEVELS = 32
# Larger vocabularies are broadcast if they fit within this many bytes.
BROADCAST_BYTES = 4 * 2**20
BYTES_PER_ENTRY = 32
# Above the broadcast limit, only levels with at least this share of the rows are broadcast.
FREQUENT_SHARE = 0.001


class LevelSummary(NamedTuple):
    """The size of a column's vocabulary and its most frequent level."""

    n_levels: int
    n_rows: int
    n_bytes: int
    mode: str


def summarize_levels(counts_df: DataFrame) -> dict[str, LevelSummary]:
    """Aggregate category counts into one summary per column, omitting columns with no categories."""
    summary_df = counts_df.groupBy("column_name").agg(
        *to_aliased_columns(
            {
                "n_levels": "count(*)",
                "n_present": "sum(n_rows)",
                "n_bytes": f"sum(octet_length(category) + {BYTES_PER_ENTRY})",
                "mode": "min(struct(-n_rows, category)).category",
            }
        )
    )
    return {name: LevelSummary(*summary) for name, *summary in summary_df.collect()}


@dataclass(frozen=True)
class Vocabulary:
    """A column's cardinality, mode and in-memory category codes."""

    n_levels: int
    mode: str | None
    codes: dict[str, int]

    @property
    def is_whole(self) -> bool:
        """Whether ``codes`` contains every level rather than only the frequent ones."""
        return len(self.codes) == self.n_levels


@dataclass(frozen=True)
class CategoryCodes:
    """Ordinal encoder that maps a column's k sorted levels to ``0..k-1``, null to -1 and unseen values to k.

    Vocabulary sizes are checked before collecting. A vocabulary too large to broadcast stays
    in ``dictionary``, a lookup table that is ranked and joined across the cluster.
    """

    vocabularies: dict[str, Vocabulary]
    dictionary: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> "CategoryCodes":
        """Learn the levels of all ``columns`` in a single scan."""
        if not columns:
            return cls({})
        counts_df = category_counts(df, columns).hint("rebalance").persist()
        try:
            summaries = summarize_levels(counts_df)
            oversized = {
                name: s for name, s in summaries.items() if s.n_bytes > broadcast_bytes
            }
            is_oversized = F.col("column_name").isin(list(oversized))
            local_codes: dict[str, dict[str, int]] = {name: {} for name in columns}
            for name, level, _ in sorted(counts_df.where(~is_oversized).collect()):
                local_codes[name][level] = len(local_codes[name])
            dictionary = (
                _rank_levels(counts_df.where(is_oversized)) if oversized else None
            )
        finally:
            counts_df.unpersist()
        for name, summary in oversized.items():
            frequent_df = _filter_levels(dictionary, name).where(
                F.col("n_rows") >= FREQUENT_SHARE * summary.n_rows
            )
            local_codes[name] = dict(frequent_df.select("category", "code").collect())
        vocabularies = {name: Vocabulary(0, None, {}) for name in columns}
        for name, summary in summaries.items():
            vocabularies[name] = Vocabulary(
                summary.n_levels, summary.mode, local_codes[name]
            )
        return cls(vocabularies, dictionary)

    def only(self, columns: Sequence[str]) -> "CategoryCodes":
        """Return an encoder restricted to ``columns``, ignoring any that were not fitted."""
        selected = {
            name: vocab for name, vocab in self.vocabularies.items() if name in columns
        }
        needs_dictionary = not all(vocab.is_whole for vocab in selected.values())
        return CategoryCodes(selected, self.dictionary if needs_dictionary else None)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with its bigint codes."""
        exprs = {name: quoted(name) for name in df.columns}
        for index, (name, vocab) in enumerate(self.vocabularies.items()):
            value = quoted(name)
            if vocab.is_whole and vocab.n_levels <= INLINE_LEVELS:
                code = _code_lookup_expr(value, vocab.codes)
            else:
                code = f"_code_{index}"
                df = self._join(df, name, f"string({value})", "category", "code", code)
            unseen_code = literal(vocab.n_levels)
            exprs[name] = (
                f"IF({value} IS NULL, {NULL_CODE}, coalesce({code}, {unseen_code}))"
            )
        return df.selectExpr(*to_select_exprs(exprs))

    def decode(self, df: DataFrame) -> DataFrame:
        """Map each fitted column's codes back to categories. Null and unseen values decode to null."""
        exprs = {name: quoted(name) for name in df.columns}
        for index, (name, vocab) in enumerate(self.vocabularies.items()):
            if vocab.is_whole and vocab.n_levels <= INLINE_LEVELS:
                levels = literal_array(sorted(vocab.codes, key=vocab.codes.get))
                exprs[name] = f"string(get({levels}, int({quoted(name)})))"
            else:
                exprs[name] = f"_text_{index}"
                df = self._join(
                    df, name, f"bigint({quoted(name)})", "code", "category", exprs[name]
                )
        return df.selectExpr(*to_select_exprs(exprs))

    def _join(
        self,
        df: DataFrame,
        name: str,
        value: str,
        join_key: str,
        wanted: str,
        result: str,
    ) -> DataFrame:
        """Left-join a column's vocabulary on ``value = join_key``, adding its ``wanted`` column as ``result``."""
        vocab = self.vocabularies[name]
        exprs = (f"{join_key} AS _given", f"{wanted} AS _wanted")
        lookup_df = create_local_dataframe(
            df.sparkSession, vocab.codes.items(), "category string, code bigint"
        )
        df = df.join(
            F.broadcast(lookup_df.selectExpr(*exprs)),
            F.expr(f"{value} = _given"),
            "left",
        )
        df = df.withColumnRenamed("_wanted", result).drop("_given")
        if vocab.is_whole:
            return df
        return _join_remaining_codes(
            df, value, _filter_levels(self.dictionary, name).selectExpr(*exprs), result
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the category codes to ``folder``."""
        vocabularies = {
            name: asdict(vocab) for name, vocab in self.vocabularies.items()
        }
        write_json(spark, f"{folder}/category_codes.json", vocabularies)
        if self.dictionary is not None:
            write_table(self.dictionary, folder, "category_dictionary")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CategoryCodes":
        """Load the category codes written by :meth:`save`."""
        state = read_json(spark, f"{folder}/category_codes.json")
        vocabularies = {name: Vocabulary(**fields) for name, fields in state.items()}
        if all(vocab.is_whole for vocab in vocabularies.values()):
            return cls(vocabularies)
        return cls(vocabularies, read_table(spark, folder, "category_dictionary"))


def _code_lookup_expr(value: str, codes: Mapping[str, int]) -> str:
    entries = ", ".join(
        f"{literal(level)}, {literal(code)}" for level, code in codes.items()
    )
    return f"CAST(map({entries}) AS map<string, bigint>)[string({value})]"


def _rank_levels(counts_df: DataFrame) -> DataFrame:
    ranked_df = number_rows(counts_df, ["column_name"], [F.col("category")], "place")
    return materialize(
        ranked_df.selectExpr("column_name", "category", "n_rows", "place - 1 AS code")
    )


def _filter_levels(dictionary: DataFrame, name: str) -> DataFrame:
    return dictionary.where(f"column_name = {literal(name)}")


def _join_remaining_codes(
    df: DataFrame, value: str, lookup_df: DataFrame, result: str
) -> DataFrame:
    """Fill in ``result`` for unmatched rows by joining a vocabulary of any size.

    Nulls and frequent levels need no lookup but would skew the shuffle, so they are salted with
    their input partition ID. Rows that need a lookup use a salt of -1 to match the dictionary.
    """
    needs_lookup = f"{result} IS NULL AND {value} IS NOT NULL"
    salted_df = df.withColumn(
        "_salt", F.expr(f"IF({needs_lookup}, -1, spark_partition_id())")
    )
    lookup_df = lookup_df.selectExpr(
        "struct(_given AS given, -1 AS salt) AS _entry", "_wanted"
    )
    join_condition = F.expr(f"struct({value} AS given, _salt AS salt) = _entry")
    return (
        salted_df.join(lookup_df, join_condition, "left")
        .withColumn(result, F.coalesce(result, "_wanted"))
        .drop("_salt", "_entry", "_wanted")
    )


class OneHotColumn(NamedTuple):
    """Metadata for one level's 0/1 indicator, including its output column name."""

    flag_no: int
    flag_name: str
    column_name: str
    level: str
    stored_as: str


@dataclass(frozen=True)
class OneHotLayout:
    """One-hot encoding with a 0/1 flag per level, dropping the first level of each column.

    The first level, nulls and unseen values are encoded as all zeros.
    """

    columns: list[str]
    flags: list[OneHotColumn]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], max_levels: int = MAX_LEVELS
    ) -> "OneHotLayout":
        """Learn the levels. Raises above ``max_levels`` in total; use :class:`CategoryCodes` in that case."""
        rows = category_counts(df, columns).limit(max_levels + 1).collect()
        if len(rows) > max_levels:
            raise ValueError(
                f"over {max_levels} levels are too many columns; flag fewer, or use codes"
            )
        flags = []
        used_names = {name.lower() for name in df.columns}
        for column in columns:
            for level in sorted(
                row.category for row in rows if row.column_name == column
            )[1:]:
                flag_no, name = len(flags) + 1, f"{column}_{level}"
                # Spark column names are case-insensitive, so "Cash" and "CASH" would collide. Spark also
                # substitutes ${variables} even inside quoted names.
                stored_as = name.replace("${", "$_{")
                while stored_as.lower() in used_names:
                    stored_as += f"_{flag_no}"
                used_names.add(stored_as.lower())
                flags.append(OneHotColumn(flag_no, name, column, level, stored_as))
        return cls(list(columns), flags)

    def transform(self, df: DataFrame) -> DataFrame:
        """Drop the fitted columns and append their one-hot flags in order."""
        passthrough_columns = [
            quoted(name) for name in df.columns if name not in self.columns
        ]
        flag_exprs = {
            flag.stored_as: f"int(string({quoted(flag.column_name)}) <=> {literal(flag.level)})"
            for flag in self.flags
        }
        return df.selectExpr(*passthrough_columns, *to_select_exprs(flag_exprs))

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the ordered flag metadata as a DataFrame."""
        schema = "flag_no int, flag_name string, column_name string, level string, stored_as string"
        return create_local_dataframe(spark, self.flags, schema)

    def raised_flags(
        self, encoded_df: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        """Convert an encoded table to sparse form: the active flag, if any, per row and source column."""

        def select_active_flag(column: str) -> DataFrame:
            flags = [flag for flag in self.flags if flag.column_name == column]
            flag_no_exprs = [
                f"IF({quoted(flag.stored_as)} = 1, {flag.flag_no}, NULL)"
                for flag in flags
            ]
            exprs = {
                "column_name": literal(column),
                "flag_no": f"coalesce({', '.join([*flag_no_exprs, 'int(NULL)'])})",
                "n_flags": str(len(flags)),
            }
            return encoded_df.selectExpr(*passthrough_columns, *to_select_exprs(exprs))

        names = literal_array(flag.flag_name for flag in self.flags)
        flag_name_expr = f"string(get({names}, flag_no - 1)) AS flag_name"
        sparse_df = union_all(map(select_active_flag, self.columns))
        return sparse_df.selectExpr(
            *passthrough_columns, "column_name", flag_name_expr, "flag_no", "n_flags"
        )
