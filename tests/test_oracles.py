"""Every report with a DuckDB statement matches it on the sample and odd tables."""

import pytest

from covermart import jobs
from covermart.plans.sql import oracle_statements
from tests.conftest import data_root
from tests.oracle_compare import compare

STATEMENTS = oracle_statements()

# Reports whose rows must come out in an order, and the order's columns.
ORDERED = {

    "invoices_as_of": ["id"],

    "unearned_premium_receivable": ["policy_locator"],
}

@pytest.mark.parametrize("root", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_report_matches_statement(spark, name, root):
    folder = data_root(root)
    df = getattr(jobs, name)(spark, folder)
    assert compare(df, folder, STATEMENTS[name], ORDERED.get(name)) == []
