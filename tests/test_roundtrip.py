"""Exact round trips and brute-force checks for jobs without reference SQL."""

import html as html_lib
import os

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from pagemetrics.functions.html import page_records
from pagemetrics.plans import store

# Label text of the kind ticket pages carry: letters, digits, punctuation,
# currency signs, entities-to-be and runs of spaces.
label = st.text(alphabet=st.sampled_from(list("ab Z9’'&<>£$€,.=-\t\xa0")), min_size=1, max_size=12).map(
    lambda s: " ".join(s.split())
).filter(bool)
item = st.tuples(label, label)
section = st.tuples(st.lists(label, min_size=1, max_size=2), st.lists(item, min_size=0, max_size=3))
group = st.tuples(label, st.lists(section, min_size=0, max_size=3))


def render(groups):
    out = ["<html><body><article>"]
    for kind, sections in groups:
        out.append(f'<div class="ticketing-column"><h2>{html_lib.escape(kind)}</h2><div class="ticketing-card">')
        for dates, items in sections:
            out.append("<div>")
            out += [f'<p class="date">{html_lib.escape(d)}</p>' for d in dates]
            out.append('<ul class="border-btm">')
            out += [
                f'<li class="item"><div>{html_lib.escape(a)}</div><div class="item-value">{html_lib.escape(b)}</div></li>'
                for a, b in items
            ]
            out.append("</ul></div>")
        out.append("</div></div>")
    out.append("</article></body></html>")
    return "".join(out)


def expected(groups):
    rows = []
    for kind, sections in groups:
        for dates, items in sections:
            day = " ".join(dates)
            for _ in dates:
                rows += [(kind, day, a, b) for a, b in items]
    return rows


@settings(max_examples=200, deadline=None)
@given(st.lists(group, min_size=0, max_size=3))
def test_rendered_records_extract_back(groups):
    assert page_records(render(groups)) == expected(groups)


def test_stored_points_match_a_brute_force_replay(spark, data_root):
    tables = os.path.join(data_root, "odd")
    pts = pd.read_parquet(os.path.join(tables, "ts_points.parquet"), dtype_backend="numpy_nullable")
    dbs = pd.read_parquet(os.path.join(tables, "ts_databases.parquet"))
    shards = pd.read_parquet(os.path.join(tables, "ts_shards.parquet"))
    shards["start_ns"] = shards.start_time.astype("datetime64[ns, UTC]").astype("int64")
    shards["end_ns"] = shards.end_time.astype("datetime64[ns, UTC]").astype("int64")
    default = dict(zip(dbs.db_name, dbs.default_policy))
    best = {}
    for r in pts.itertuples(index=False):
        if r.db_name not in default:
            continue
        policy = default[r.db_name] if pd.isna(r.retention_policy) else r.retention_policy
        written_ns = int(r.written_at.value)
        t = int(r.time_ns) if pd.notna(r.time_ns) else written_ns
        hit = shards[(shards.db_name == r.db_name) & (shards.retention_policy == policy)]
        hit = hit[(hit.start_ns <= t) & (t < hit.end_ns)]
        if hit.empty:
            continue
        tags = dict(r.tags)
        key_text = r.measurement + "".join(f",{k}={tags[k]}" for k in sorted(tags, key=lambda k: k.encode()))
        for field, value in dict(r.fields).items():
            key = (r.db_name, policy, key_text, t, field)
            rank = (written_ns, value)
            if key not in best or rank > best[key][0]:
                best[key] = (rank, value, int(hit.shard_id.iloc[0]))
    got = {
        (r.db_name, r.retention_policy, r.series_key, r.time_ns, r.field): (r.value, r.shard_id)
        for r in store.stored_points(spark, tables).collect()
    }
    want = {k: (v[1], v[2]) for k, v in best.items()}
    assert got == want
