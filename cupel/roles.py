"""Column roles, either specified by the caller or inferred from column names."""

import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql.types import NumericType, StructType

from cupel.columns import METADATA_COLUMNS, RAW_SUFFIX, STATUS

# Inference rules. Names match exactly; fragments match as case-insensitive substrings, so a
# column called "paid" is inferred to be a key.
KEY_FRAGMENT = "id"
KEY_NAME = "code"
FALLBACK_KEY_NAME = "name"
TEXT_NAMES = ("name", "Name", "product_name", "store_name", "category")
NUMERIC_NAMES = ("amount", "price", "quantity", "revenue", "sales", "cost")
NON_NEGATIVE_NAMES = ("amount", "price", "revenue", "sales")
PHONE_NAME = "phone"
EMAIL_NAME = "email"
DATE_FRAGMENTS = ("date", "time")
ENTITY_FRAGMENTS = ("name", "store", "product")
AMOUNT_FRAGMENTS = ("amount", "price", "revenue", "sales", "total")

# Pipeline metadata columns get no role, even when an export is re-ingested and they are renamed
# with the raw suffix. An uploaded status column is treated as business data.
_METADATA_NAMES_PATTERN = "|".join(name for name in METADATA_COLUMNS if name != STATUS)
ROLELESS_PATTERN = f"(?i:(?:{_METADATA_NAMES_PATTERN})(?:{RAW_SUFFIX})*)"

NO_COLUMN = ""


@dataclass(frozen=True)
class Roles:
    """Column names by role. ``None`` infers a role; an empty list or ``NO_COLUMN`` disables it.

    Attributes:
        keys: Deduplication keys. A row is dropped if any key is null, or if an earlier row in
            its batch has the same keys.
        imputed: Numeric columns whose missing values are imputed with the median.
        text: Columns to trim and lowercase.
        numeric: Columns parsed as numbers.
        temporal: Columns parsed as timestamps.
        non_negative: Columns where a negative value makes the row invalid.
        phones: Columns where a malformed phone number makes the row invalid.
        emails: Columns where a malformed email address makes the row invalid.
        checked_dates: Columns where an unparseable date makes the row invalid. Never inferred.
        entity: The customer, store or product column that Gold reports on.
        date: The transaction date column. Falls back to the ingestion date if absent.
        amount: The transaction amount column. If absent, each transaction counts as 1.
        order: An integer column, unique within each source, that defines row order. Never inferred.
    """

    keys: Sequence[str] | None = None
    imputed: Sequence[str] | None = None
    text: Sequence[str] | None = None
    numeric: Sequence[str] | None = None
    temporal: Sequence[str] | None = None
    non_negative: Sequence[str] | None = None
    phones: Sequence[str] | None = None
    emails: Sequence[str] | None = None
    checked_dates: Sequence[str] = ()
    entity: str | None = None
    date: str | None = None
    amount: str | None = None
    order: str = NO_COLUMN

    def __post_init__(self) -> None:
        for role, names in vars(self).items():
            if isinstance(names, str) and role not in (
                "entity",
                "date",
                "amount",
                "order",
            ):
                raise TypeError(f"role {role!r} takes a list of names, not {names!r}")

    def resolve(self, schema: StructType) -> "Roles":
        """Infer unset roles. Raises ``ValueError`` if an explicit role names a missing column."""
        explicit_roles = {
            role: names for role, names in asdict(self).items() if names is not None
        }
        for role, names in explicit_roles.items():
            for name in [names] if isinstance(names, str) else names:
                if name != NO_COLUMN and name not in schema.names:
                    raise ValueError(
                        f"role {role!r} names {name!r}; the table has {schema.names}"
                    )
        return Roles(**{**self._guesses(schema), **explicit_roles})

    def _guesses(self, schema: StructType) -> dict[str, Sequence[str] | str]:
        """Infer roles from the schema, excluding metadata columns.

        ID and contact columns are never imputed. An explicit amount or date column is cleaned in
        the same way as one recognized by name.
        """
        exclude_pattern = re.compile(f"{ROLELESS_PATTERN}|{STATUS}")
        names = [name for name in schema.names if not exclude_pattern.fullmatch(name)]
        numeric_cols = [
            name for name in names if isinstance(schema[name].dataType, NumericType)
        ]
        keys = _infer_keys(names) if self.keys is None else self.keys
        identifier_cols = {
            *keys,
            *_infer_keys(names),
            self.entity,
            self.date,
            self.order,
        } - {self.amount}
        date_cols = _filter_by_substrings(names, DATE_FRAGMENTS)
        entity_cols = _filter_by_substrings(
            names, ENTITY_FRAGMENTS
        ) or _filter_by_substrings(names, [KEY_FRAGMENT])

        def filter_existing(*candidates: str | None) -> list[str]:
            return [name for name in dict.fromkeys(candidates) if name in names]

        return {
            "keys": keys,
            "imputed": [
                name
                for name in numeric_cols
                if name not in {*identifier_cols, PHONE_NAME, EMAIL_NAME}
            ],
            "text": filter_existing(*TEXT_NAMES),
            "numeric": filter_existing(*NUMERIC_NAMES, self.amount),
            "temporal": [
                name
                for name in filter_existing(*date_cols, self.date)
                if name not in numeric_cols
            ],
            "non_negative": filter_existing(*NON_NEGATIVE_NAMES, self.amount),
            "phones": filter_existing(PHONE_NAME),
            "emails": filter_existing(EMAIL_NAME),
            "entity": _first_column(entity_cols or names),
            "date": _first_column(date_cols),
            "amount": _first_column(_filter_by_substrings(names, AMOUNT_FRAGMENTS)),
        }


INFERRED_ROLES = Roles()


def _infer_keys(names: Sequence[str]) -> list[str]:
    keys = [
        name
        for name in names
        if KEY_FRAGMENT in name.lower() or name.lower() == KEY_NAME
    ]
    return keys or [name for name in names if name == FALLBACK_KEY_NAME]


def _filter_by_substrings(names: Sequence[str], substrings: Sequence[str]) -> list[str]:
    return [
        name
        for name in names
        if any(substring in name.lower() for substring in substrings)
    ]


def _first_column(names: Sequence[str]) -> str:
    return names[0] if names else NO_COLUMN
