"""Every job that has reference SQL returns exactly what DuckDB computes from it."""

import os

import pytest

from usagemart import oracle
from usagemart.plans import activity, audits, content, dimensions, facts, mining, reports, staging, warehouse

from conftest import data_root
from rowcompare import diff

MODULES = (reports, content, audits, activity, mining, staging, dimensions, facts, warehouse)
STATEMENTS = oracle.statements()


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, name, folder):
    sf_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(sf_dir):
        pytest.skip(f"no {folder} data")
    problems = diff(job(name)(spark, sf_dir), STATEMENTS[name], sf_dir)
    assert problems == "", problems
