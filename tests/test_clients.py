"""Duplicate clients against a brute-force pairwise comparison."""

import unicodedata

from stockflow.plans import clients
from stockflow.sources.tables import load_tables
from tests.conftest import data_dir


def norm(s):
    if s is None:
        return None
    s = unicodedata.normalize("NFD", s.strip().casefold())
    return "".join(ch for ch in s if not unicodedata.combining(ch))


def brute_pairs(rows):
    out = {}
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            x, y = (a, b) if a["id"] < b["id"] else (b, a)
            kinds = [k for k in ("email", "phone")
                     if norm(x[k]) is not None and norm(x[k]) == norm(y[k])]
            if kinds:
                out[(x["id"], y["id"])] = "both" if len(kinds) == 2 else kinds[0]
    return out


def test_candidates_match_brute_force(spark):
    t = load_tables(spark, data_dir("odd"))
    rows = [r.asDict() for r in t["client_accounts"].collect()]
    want = brute_pairs(rows)
    got = {(r["id_a"], r["id_b"]): r["matched_on"]
           for r in clients.duplicate_client_candidates(t).collect()}
    assert got == want


def test_groups_are_connected_components(spark):
    t = load_tables(spark, data_dir("odd"))
    rows = [r.asDict() for r in t["client_accounts"].collect()]
    parent = {r["id"]: r["id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in brute_pairs(rows):
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for r in rows:
        groups.setdefault(find(r["id"]), []).append(r["id"])
    want = {c: (min(g), len(g)) for g in groups.values() if len(g) > 1 for c in g}
    got = {r["client_id"]: (r["group_id"], r["group_size"])
           for r in clients.link_duplicate_clients(t).collect()}
    assert got == want
