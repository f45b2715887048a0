"""Published tables: complete, replaced as a whole, and kept when a run fails."""

from __future__ import annotations

import pytest

from orderlens.plans import executive, network, publish
from orderlens.sources.sinks import published


def rows(df):
    return sorted(map(str, df.collect()))


def test_reports_read_the_written_tables(spark, odd_dir, scratch):
    manifest = publish.refresh_cleaned_tables(spark, odd_dir, scratch)
    assert {r.table_name for r in manifest.collect()} == set(publish.REFRESHED)
    for row in manifest.collect():
        table = published(spark, scratch, row.table_name)
        assert table.count() == row.rows_written > 0
        assert row.rows_read == row.rows_written + row.duplicates_removed + row.rows_rejected
        clean, _ = publish.REFRESHED[row.table_name]
        assert rows(table) == rows(clean(spark, odd_dir))
    stored = executive.market_share(published(spark, scratch, "clean_orders"))
    assert rows(stored) == rows(executive.market_share_from(spark, odd_dir))


def test_a_failed_run_leaves_the_last_tables(spark, odd_dir, sample_dir, scratch, monkeypatch):
    first = publish.refresh_cleaned_tables(spark, odd_dir, scratch)
    before = {name: rows(published(spark, scratch, name)) for name in publish.REFRESHED}
    with monkeypatch.context() as broken:
        broken.setitem(publish.REFRESHED, "clean_census", (
            lambda spark, base: publish.census.census_from(spark, base).limit(3),
            ("census_raw",)))
        with pytest.raises(ValueError, match="clean_census"):
            publish.refresh_cleaned_tables(spark, sample_dir, scratch)
    assert before == {name: rows(published(spark, scratch, name))
                      for name in publish.REFRESHED}
    assert rows(publish.refresh_cleaned_tables(spark, odd_dir, scratch)) == rows(first)
    assert before == {name: rows(published(spark, scratch, name))
                      for name in publish.REFRESHED}


def test_expansion_tables(spark, sample_dir, scratch):
    report = publish.publish_expansion_tables(spark, sample_dir, scratch)
    got = {(r.table_name, r.company): r for r in report.collect()}
    assert len(got) == 7
    priority = network.expansion_priority_from(spark, sample_dir).collect()
    for company, _ in network.COMPANY_COLUMNS:
        own = [r.expansion_priority for r in priority if r.company == company]
        full, top = (got[name, company] for name in ("expansion_priority", "expansion_top10"))
        assert (full.rows_written, top.rows_written) == (len(own), min(10, len(own)))
        assert full.top_score == top.top_score == max(own, default=None)
    assert got["metro_density", "All"].rows_written == \
        network.metro_density_from(spark, sample_dir).count()
