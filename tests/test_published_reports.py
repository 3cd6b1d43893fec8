"""Reports from published tables, pages of positions, and metadata that is JSON."""

import json
import os

import pytest

from vaultflow.plans import refresh, reports
from vaultflow.plans.context import VaultData
from vaultflow.plans.published import publish_reports

FOLDER = f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_published_reports_equal_those_from_raw_logs(spark, scratch, monkeypatch):
    from vaultflow import jobs
    first = {tuple(r) for r in publish_reports(spark, FOLDER, scratch).collect()}
    assert len({r[0] for r in first}) == 8
    for name in {r[0] for r in first}:
        table, direct = refresh.current_table(spark, f"{scratch}/reports", name), getattr(jobs, name)(spark, FOLDER)
        assert rows(table) == rows(direct) and dict(table.dtypes) == dict(direct.dtypes), name
        assert sum(r[2] for r in first if r[0] == name) == table.count()
    old = refresh.current_run(spark, f"{scratch}/reports")
    written = []

    def stop(spark, path, text):
        written.append(path)
        if path.endswith("CURRENT"):
            raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(refresh, "replace_text", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.publish(spark, f"{scratch}/reports", {"sync_status": jobs.sync_status(spark, FOLDER)})
    assert refresh.current_run(spark, f"{scratch}/reports") == old and written


def test_pages_hold_every_position_once(spark):
    data = VaultData(spark, FOLDER)
    want = {"integrated_position": reports.integrated_position(data).collect(), "user_position": reports.user_position(data).collect()}
    pages, offset = [], 0
    while page := reports.paginate_positions(data, offset=offset, limit=3).collect():
        pages.append(page)
        offset += 3
    got = sorted((r for page in pages for r in page), key=lambda r: (r.report, r.chain_id, r.user_address, r.row_number))
    orders = {"integrated_position": lambda r: (r.vault_name is None, r.vault_name or "", r.vault_id), "user_position": lambda r: (-r.position_value, r.vault_id)}
    expected = []
    for name, found in sorted(want.items()):
        for user in sorted({(r.chain_id, r.user_address) for r in found}):
            own = sorted((r for r in found if (r.chain_id, r.user_address) == user), key=orders[name])
            expected += [(name, *user, r.vault_address, k, len(own)) for k, r in enumerate(own, 1)]
    assert [(r.report, r.chain_id, r.user_address, r.vault_address, r.row_number, r.total) for r in got] == expected
    assert len(pages) > 1 and all(r.next_offset == (o if (o := (r.row_number - 1) // 3 * 3 + 3) < r.total else None) for r in got)


@pytest.mark.parametrize("offset, limit", [(-1, 20), (0, 0), (0, 101)])
def test_pages_out_of_bounds_are_an_error(spark, offset, limit):
    with pytest.raises(ValueError):
        reports.paginate_positions(VaultData(spark, FOLDER), offset=offset, limit=limit)


def test_only_json_counts_as_metadata(spark):
    """Texts made up for the test; Python's reader, which allows repeated keys, decides."""
    texts = ['{"a": 1, "a": 2}', '{"structure": {"mother": "0x1", "mother": "0x2"}}', '{"a": 1', "{'a': 1, 'a': 2}", '{"a": "it\'s", "a": 2}', "[1, 2]", "1, 2",
             '{"a": 1} x', '{"a": 1, "a": 1} x', '"text"', "", "  ", "null", None, '{"a": "\\"", "a": 1}', '{"a": "b\nc", "a": 1}', "plain", '{"ü": [{}, {"x": null}]}']

    def valid(text):
        try:
            return text is not None and json.loads(text) is not None
        except ValueError:
            return False

    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    assert [r[0] for r in df.orderBy("k").select(reports.is_json(df.t)).collect()] == [valid(t) for t in texts]


def test_long_strings_in_metadata_are_json(spark):
    """Descriptions made up for the test; each is longer than a matcher that keeps every character on its stack can take."""
    plain, escaped = "ä word " * 300_000, 'a "quoted" \\ word ' * 100_000
    texts = [json.dumps({"description": plain}), json.dumps({"a": escaped, "b": 1}), json.dumps({"a": plain})[:-2], "{'a': '" + plain + "', 'a': 1}"]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, t string")
    assert [r[0] for r in df.orderBy("k").select(reports.is_json(df.t)).collect()] == [True, True, False, False]
