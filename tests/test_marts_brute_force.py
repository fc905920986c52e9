"""Links and marts against naive nested-loop joins over the collected inputs."""

from collections import Counter, defaultdict

import pytest

from currant import jobs
from currant.functions import jsontext as J
from currant.plans.staging import AP, WP


@pytest.fixture(scope="module")
def layers(spark, sf001):
    return jobs.Layers(spark, sf001)


def _ints(items, key):
    import re
    out = []
    for e in items:
        v = e.get(key) if isinstance(e, dict) else None
        out.append(int(v) if v is not None and not isinstance(v, bool) and re.fullmatch(r"-?[0-9]+", str(v)) else None)
    return out


def test_wp_plan_links(layers):
    import json
    versions = layers.versions.collect()
    pairs, fields = defaultdict(list), defaultdict(list)
    for v in versions:
        progs = json.loads(v[WP]) if v[WP] else []
        flds = json.loads(v[AP]) if v[AP] else []
        p_ids, f_ids = _ints(progs, "id"), _ints(flds, "ap_isu_id")
        for i in range(min(len(p_ids), len(f_ids))):
            if p_ids[i] is not None and f_ids[i] is not None:
                pairs[v.id].append(p_ids[i])
        fields[v.id].extend(f_ids)
    expected = Counter((w, u) for pid in pairs for w in pairs[pid] for u in fields[pid])
    got = Counter(tuple(r) for r in layers.wp_up.collect())
    assert got == expected


def test_plan_by_state_mart(layers):
    plans = [r.app_isu_id for r in layers.plans.collect()]
    links = [tuple(r) for r in layers.wp_up.collect()]
    wps = layers.wps.collect()
    states = {r.id: r.state_name for r in layers.states.collect()}
    codes, annotated = defaultdict(set), Counter()
    by_wp = defaultdict(list)
    for w in wps:
        by_wp[w.wp_id].append(w)
    links_by_up = defaultdict(list)
    for w, u in links:
        links_by_up[u].append(w)
    for up in plans:
        if up is None:
            continue
        for w in links_by_up[up]:
            for row in by_wp[w]:
                if row.wp_status in states:
                    key = (up, states[row.wp_status])
                    annotated[key] += 0 if row.wp_description is None else 1
                    codes[key]
                    if row.discipline_code is not None:
                        codes[key].add(row.discipline_code)
    expected = {k: (len(codes[k]), annotated[k]) for k in codes}
    got = {(r.up_id, r.state_name): (r.state_count, r.annotated) for r in layers.plan_wp_status.collect()}
    assert got == expected


def test_link_counts_equal_counted_links(layers):
    from currant.plans import detail
    counted = Counter({(r.wp_id, r.up_id): r["count"]
                       for r in layers.wp_up.groupBy("wp_id", "up_id").count().collect()})
    got = Counter({(r.wp_id, r.up_id): r.links for r in detail.wp_plan_link_counts(layers.versions).collect()})
    assert got == counted
