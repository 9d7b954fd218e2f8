"""Tables, keys and constants of the lending data model."""

APPLICANT_KEY = "sk_id_curr"
PREVIOUS_LOAN_KEY = "sk_id_prev"
BUREAU_LOAN_KEY = "sk_id_bureau"
KEY_COLUMNS = (APPLICANT_KEY, PREVIOUS_LOAN_KEY, BUREAU_LOAN_KEY)
KEY_PREFIX = "sk_id_"

LABEL = "target"
REPAID, DEFAULTED = 0, 1
CLASSES = (REPAID, DEFAULTED)

# The "train" dataset holds applicants with a known outcome; "test" holds the applicants to score.
DATASET_TABLES = {"train": "application_train", "test": "application_test"}
APPLICATION_TABLES = tuple(DATASET_TABLES.values())
HISTORY_TABLES = (
    "bureau",
    "bureau_balance",
    "previous_application",
    "installments_payments",
    "pos_cash_balance",
    "credit_card_balance",
)
LENDING_TABLES = APPLICATION_TABLES + HISTORY_TABLES
SOURCE_TABLES = (*LENDING_TABLES, "columns_description")

# The tables in which each key is the primary key. In all other tables it is a foreign key.
PARENT_TABLES_BY_KEY = {
    APPLICANT_KEY: APPLICATION_TABLES,
    PREVIOUS_LOAN_KEY: ("previous_application",),
    BUREAU_LOAN_KEY: ("bureau",),
}

# Sentinel value of days_employed for applicants who are not employed.
DAYS_EMPLOYED_SENTINEL = 365243
DAYS_PER_YEAR = 365.25

DEFAULT_SEED = 42


def is_key_or_label(column: str) -> bool:
    """Return whether a column is a key or the label rather than a feature."""
    return column == LABEL or column.startswith(KEY_PREFIX)
