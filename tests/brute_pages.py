"""A plain-Python statement of page acceptance and node flattening, row by row.

It reads the same landed rows and follows the collection rules literally, so the Spark
plans can be checked against it on small tables.
"""

import json
from decimal import ROUND_HALF_UP, Decimal

MAX_PAGES = 3


def _obj(body):
    if body is None or not body.strip():
        return None
    try:
        v = json.loads(body)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _path(v, *keys):
    for k in keys:
        if not isinstance(v, dict):
            return None
        v = v.get(k)
    return v


def classify(row):
    obj = _obj(row["body"])
    edges = _path(obj, "data", "search", "products", "edges") if obj is not None else None
    edges = edges if isinstance(edges, list) else []
    if row["status"] is None:
        outcome = "transport_error"
    elif row["status"] != 200:
        outcome = "http_status"
    elif obj is None:
        outcome = "malformed"
    elif not edges:
        outcome = "empty"
    else:
        outcome = "ok"
    return obj is not None, edges, outcome


def distinct_landings(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["fetch_id"], r)
    return list(seen.values())


def counting(rows):
    best = {}
    for r in distinct_landings(rows):
        k = (r["run_id"], r["category"], r["page"])
        if k not in best or (r["fetched_at"], r["fetch_id"]) < (best[k]["fetched_at"], best[k]["fetch_id"]):
            best[k] = r
    return best


def accepted(rows, policy="strict"):
    best = counting(rows)
    groups = {}
    for (run, cat, page), r in best.items():
        if page < MAX_PAGES:
            groups.setdefault((run, cat), []).append(r)
    out = []
    for _, rs in groups.items():
        for r in sorted(rs, key=lambda x: x["page"]):
            is_obj, edges, outcome = classify(r)
            fails = outcome != "ok" if policy == "strict" else not is_obj
            if fails:
                break
            out.append((r, edges))
    return out


def _money(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return Decimal("0.00")
    return Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _text(v):
    if v is None:
        return ""
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def flatten(rows, policy="strict"):
    out = []
    for r, edges in accepted(rows, policy):
        for pos, e in enumerate(edges):
            node = e.get("node") if isinstance(e, dict) else None
            if not isinstance(node, dict) or not node:
                continue
            nid = node.get("id")
            brand = _path(node, "brand", "displayable_name")
            lp = _money(_path(node, "price", "original"))
            p = _money(_path(node, "price", "current"))
            disc = ((lp - p) * 100 / lp).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP) if lp > 0 else Decimal("0.0")
            tags = node.get("tags")
            first = tags[0] if isinstance(tags, list) and tags else None
            out.append(dict(
                run_id=r["run_id"], category=r["category"], category_ord=r["category_ord"], page=r["page"],
                pos=pos, listing_id=None if nid is None else _text(nid),
                title=_text(_path(node, "title", "name")),
                brand="sem marca" if brand in (None, "") else _text(brand),
                list_price=lp, price=p, discount_pct=disc, has_discount=p < lp,
                size=_text(_path(node, "size", "name")),
                free_shipping=_path(node, "shipping", "free") is True,
                is_used=node.get("used") is not False,
                seller=_text(_path(node, "store", "displayable", "name")),
                store_path=_text(_path(node, "store", "path")),
                subcategory=_text(_path(node, "categories", "sub_category", "slug")),
                tag=_text(first.get("text") if isinstance(first, dict) else None),
            ))
    return out


def build(rows):
    best = {}
    for r in flatten(rows):
        k = r["listing_id"]
        key = (r["run_id"], r["category_ord"], r["page"], r["pos"])
        if k not in best or key < best[k][0]:
            best[k] = (key, r)
    return [v[1] for v in best.values()]


def quarantine(rows):
    best = counting(rows)
    kept = {r["fetch_id"] for r, _ in accepted(rows)}
    stop = {}
    for (run, cat, page), r in best.items():
        if page < MAX_PAGES and classify(r)[2] != "ok":
            stop[(run, cat)] = min(stop.get((run, cat), page), page)
    out = {}
    for r in distinct_landings(rows):
        if r["fetch_id"] in kept:
            continue
        k = (r["run_id"], r["category"], r["page"])
        outcome = classify(r)[2]
        if best[k]["fetch_id"] != r["fetch_id"]:
            reason = "superseded"
        elif r["page"] >= MAX_PAGES:
            reason = "beyond_page_limit"
        elif outcome != "ok":
            reason = outcome
        else:
            reason = "after_failure"
        out[r["fetch_id"]] = reason
    return out
