"""Customers and accounts of one person, on made-up records."""

import pytest

from shelfwise.plans import people
from tests.tiny import t, write_extract


def _shopper(customer_id, name=None, phone=None, cpf=None, cnpj=None):
    return dict(customer_id=customer_id, name=name, phone=phone, cpf=cpf, cnpj=cnpj, created_ts=t("2024-01-01 00:00"))


def _account(account_id, name=None, phone=None, tax_id=None):
    return dict(account_id=account_id, name=name, phone=phone, tax_id=tax_id, created_ts=t("2024-01-01 00:00"))


@pytest.mark.parametrize("few", [0, 20])  # names of a phone compared by their parts, and directly
def test_people_by_tax_id_phone_and_name(spark, monkeypatch, few):
    monkeypatch.setattr(people, "FEW", few)
    root = write_extract(spark, {
        "shoppers": [
            _shopper(1, "Ana Lima", "(11) 98888-7777", cpf="111.222.333-44"),
            _shopper(2, "Rui", None, cpf="11122233344"),  # tax id of 1 in another format
            _shopper(3, "ana  lima ", "88887777"),  # name of 1
            _shopper(4, "Bia", "98888-7777"),  # another name
            _shopper(5, "Ana Lima", "5555-4444"),  # another phone
            _shopper(6, " ", "98888-7777", cpf="123"),
            _shopper(7, None, "98888-7777", cpf=""),
            _shopper(8, "Al", "3333-2222"), _shopper(9, "Bo", "3333-2222"),  # two edits, short names
        ],
        "web_accounts": [
            _account(1, "Anna Lim", "11988887777"),  # two edits from 1
            _account(2, "Annna Li", None, tax_id="12.345.678/0001-99"),
            _account(3, "Xy", None, tax_id="12345678000199"),
            _account(4, "Anna Limmaa", "11988887777"),  # two edits from nobody but through nothing
        ],
    })
    got = sorted(tuple(r) for r in people.duplicate_customers(spark, root).collect())
    first = [("shop", 1), ("shop", 2), ("shop", 3), ("web", 1)]
    assert got == sorted(
        [(*r, "shop", 1, 4) for r in first] + [("shop", k, "shop", 8, 2) for k in (8, 9)] + [("web", k, "web", 2, 2) for k in (2, 3)]
    )


def test_no_records(spark):
    assert people.duplicate_customers(spark, write_extract(spark, {})).count() == 0
