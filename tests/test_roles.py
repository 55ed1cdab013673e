"""Tests for inferring column roles from names and overriding the inferred roles."""

import pytest
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cupel.roles import NO_COLUMN, Roles


def schema(*names: str) -> StructType:
    """Build a schema of string columns, using double for names prefixed with ``#``."""
    dtypes = {True: DoubleType(), False: StringType()}
    return StructType(
        [StructField(name.lstrip("#"), dtypes[name[0] == "#"]) for name in names]
    )


def test_inferred_roles_follow_naming_rules():
    names = [
        "#order_id",
        "#price",
        "store",
        "Name",
        "amount",
        "sale_date",
        "#lifetime",
        "phone",
    ]
    assert Roles().resolve(schema(*names)) == Roles(
        keys=["order_id"],
        imputed=["price", "lifetime"],
        text=["Name"],
        numeric=["amount", "price"],
        temporal=["sale_date"],
        non_negative=["amount", "price"],
        phones=["phone"],
        emails=[],
        entity="store",
        date="sale_date",
        amount="price",
    )


@pytest.mark.parametrize(
    ("names", "keys", "entity"),
    [
        (["x", "paid", "CODE", "name"], ["paid", "CODE"], "name"),
        (["x", "name"], ["name"], "name"),
        (["x", "Name"], [], "Name"),
        (["x", "ID"], ["ID"], "ID"),
        (["_row_order", "x", "is_valid_record", "_ingestion_timestamp"], [], "x"),
        (["layer"], [], NO_COLUMN),
    ],
)
def test_keys_and_entity_have_fallbacks(names, keys, entity):
    roles = Roles().resolve(schema(*names))
    assert (roles.keys, roles.entity, roles.date) == (keys, entity, NO_COLUMN)


def test_explicit_roles_take_precedence_and_inform_inference():
    explicit_roles = Roles(keys=["k"], entity="who", amount="paid", date="when")
    roles = explicit_roles.resolve(schema("#k", "#who", "#paid", "when", "#phone"))
    assert roles.keys == ["k"]
    assert roles.imputed == roles.numeric == roles.non_negative == ["paid"]
    assert roles.temporal == ["when"]


def test_role_can_be_disabled():
    roles = Roles(keys=[], amount=NO_COLUMN).resolve(schema("id", "#total"))
    assert (roles.keys, roles.amount) == ([], NO_COLUMN)


@pytest.mark.parametrize("roles", [Roles(keys=["id", "gone"]), Roles(order="gone")])
def test_rejects_role_referencing_missing_column(roles):
    with pytest.raises(ValueError, match="'gone'"):
        roles.resolve(schema("id"))


def test_rejects_string_for_list_role():
    with pytest.raises(TypeError, match="keys"):
        Roles(keys="id")
