"""Sequential reference implementations used as test oracles (small inputs only)."""

import json
from collections import defaultdict


def walk_pages(rows, quota=4000, max_pages=40, stale_limit=3, cutoff=True):
    """Walk pages in crawl order exactly as the crawler does, one page at a time.

    rows: dicts with category, query_ord, query_tag, page, path, body.
    Returns (per-query {(cat, tag): (last_page, reason, n_new)},
             catalog {(cat, id): (seq, path, pos)}).
    """
    by_cat = defaultdict(list)
    for r in rows:
        by_cat[r["category"]].append(r)
    stops, firsts = {}, {}
    for cat, rs in by_cat.items():
        rs.sort(key=lambda r: (r["query_ord"], r["query_tag"], r["page"]))
        seen, seq = set(), 0
        queries = []
        for r in rs:
            k = (r["query_ord"], r["query_tag"])
            if not queries or queries[-1][0] != k:
                queries.append((k, []))
            queries[-1][1].append(r)
        for (_, tag), prs in queries:
            run, last, reason, n_new = 0, None, "end", 0
            for r in prs:
                try:
                    body = json.loads(r["body"]) if r["body"] is not None else None
                except ValueError:
                    body = None
                if not isinstance(body, list) or not all(isinstance(p, dict) for p in body):
                    continue
                last = r["page"]
                new = 0
                for pos, p in enumerate(body):
                    pid = p.get("id")
                    if pid and pid not in seen:
                        seen.add(pid)
                        new += 1
                        seq += 1
                        if seq <= quota:
                            firsts[(cat, pid)] = (seq, r["path"], pos)
                n_new += new
                run = run + 1 if new == 0 else 0
                if not cutoff:
                    continue
                if len(body) == 0:
                    reason = "empty"
                    break
                if run >= stale_limit:
                    reason = "stale"
                    break
                if r["page"] >= max_pages:
                    reason = "cap"
                    break
            stops[(cat, tag)] = (last, reason, n_new)
    return stops, firsts
