"""Every job that has reference SQL must return the same bag of rows as DuckDB,
on the regular tables and on the small odd tables (nulls, copies, repeated keys)."""

import importlib

import pytest

from tests.compare import assert_same

MODULES = ["page_views", "settings", "mirror", "profiles", "topics", "text", "streams", "timing", "ingest", "tasks", "activity", "live", "completeness", "navigation", "members"]

EXTRA = {
    # Jobs whose reference SQL is shared with another function of the module.
    ("ingest", "member_last_seen"): ("page_views", "MEMBER_LAST_SEEN_SQL"),
}


def pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"eventide.plans.{m}")
        for name in dir(mod):
            if name.endswith("_SQL") and hasattr(mod, name[:-4].lower()):
                out.append((m, name[:-4].lower(), m, name))
    for (m, fn), (sm, sql) in EXTRA.items():
        out.append((m, fn, sm, sql))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,function,sql_module,sql_name", pairs())
def test_matches_reference_sql(spark, module, function, sql_module, sql_name, folder):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    fn = getattr(importlib.import_module(f"eventide.plans.{module}"), function)
    sql = getattr(importlib.import_module(f"eventide.plans.{sql_module}"), sql_name)
    assert_same(fn(spark, data_dir), data_dir, sql) >= 0
