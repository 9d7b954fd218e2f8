"""Features derived from the application table in a single projection, with no shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.features.definitions import resolve_computable_features, inputs_of
from riskloom.functions.columns import finite_only
from riskloom.functions.credit import age_group, years_since
from riskloom.functions.sql import flag, smoothed_ratio, sum_of, with_expressions
from riskloom.lending import DAYS_EMPLOYED_SENTINEL

# Substring that identifies document flag columns, and the names of the contact flag columns.
DOCUMENT_FLAG = "flag_document"
CONTACT_FLAGS = (
    "flag_mobil",
    "flag_emp_phone",
    "flag_work_phone",
    "flag_cont_mobile",
    "flag_phone",
    "flag_email",
)

_DAYS_EMPLOYED = f"nullif({{days_employed}}, {DAYS_EMPLOYED_SENTINEL})"

RATIO_FEATURES = {
    "income_credit_ratio": smoothed_ratio("{amt_income_total}", "{amt_credit}"),
    "income_per_person": smoothed_ratio("{amt_income_total}", "{cnt_fam_members}"),
    "income_annuity_ratio": smoothed_ratio("{amt_income_total}", "{amt_annuity}"),
    "credit_goods_ratio": smoothed_ratio("{amt_credit}", "{amt_goods_price}"),
    "credit_income_ratio": smoothed_ratio("{amt_credit}", "{amt_income_total}"),
}

AGE_FEATURES = {
    "age": f"bround({years_since('{days_birth}')})",
    "age_group": age_group("{age}"),
    "days_employed_anomaly": flag(f"{{days_employed}} = {DAYS_EMPLOYED_SENTINEL}"),
    "years_employed": years_since(_DAYS_EMPLOYED),
    "employed": flag("{years_employed} > 0"),
}


def build_flag_features(columns: Sequence[str]) -> dict[str, str]:
    """Build the document, contact, ownership and family feature formulas for the given columns."""

    def build_count_formulas(
        flag_columns: list[str], count_name: str, indicator_name: str
    ) -> dict[str, str]:
        sum_expr = sum_of([f"coalesce(bigint({{{name}}}), 0)" for name in flag_columns])
        return (
            {count_name: sum_expr, indicator_name: flag(f"{{{count_name}}} > 0")}
            if flag_columns
            else {}
        )

    document_columns = [name for name in columns if DOCUMENT_FLAG in name]
    contact_columns = [name for name in columns if name in CONTACT_FLAGS]
    return {
        **build_count_formulas(document_columns, "document_count", "has_documents"),
        **build_count_formulas(
            contact_columns, "contact_info_count", "has_contact_info"
        ),
        "owns_car": flag("{flag_own_car} = 'Y'"),
        "owns_property": flag("{flag_own_realty} = 'Y'"),
        "has_children": flag("{cnt_children} > 0"),
        "adults_in_family": "bigint({cnt_fam_members}) - {cnt_children}",
    }


def add_applicant_features(applicants: DataFrame) -> DataFrame:
    """Add the ratio, age and flag features, and replace the ``days_employed`` sentinel with null."""
    features = resolve_computable_features(
        _build_formulas(applicants.columns), applicants.columns
    )
    return with_expressions(finite_only(applicants), features)


def get_applicant_input_columns(columns: Sequence[str]) -> list[str]:
    """Return the subset of ``columns`` referenced by applicant features."""
    input_columns = set().union(*map(inputs_of, _build_formulas(columns).values()))
    return [name for name in columns if name in input_columns]


def _build_formulas(columns: Sequence[str]) -> dict[str, str]:
    return (
        RATIO_FEATURES
        | AGE_FEATURES
        | build_flag_features(columns)
        | {"days_employed": _DAYS_EMPLOYED}
    )
