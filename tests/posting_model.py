"""A plain sequential model of order posting, for checking the Spark plans.

It walks the lines one at a time in seq order, exactly as the rules read, on
small tables collected to the test process.
"""

import decimal


def post_sequentially(products, configs, batches, orders, lines, allocate=True):
    """``products``: {id: stock}; ``configs``: {id: (product_id, price, stock)};
    ``batches``: {id: (configuration_id, created_at, stock)}; ``orders``: {id: total};
    ``lines``: iterable of dicts with seq, order_id, configuration_id,
    price_per_unit, quantity.  Returns {seq: outcome dict} and final state.
    """
    pstock = dict(products)
    cstock = {k: v[2] for k, v in configs.items()}
    bstock = {k: v[2] for k, v in batches.items()}
    by_cfg = {}
    for bid, (cid, created, _) in batches.items():
        by_cfg.setdefault(cid, []).append((created, bid))
    for v in by_cfg.values():
        v.sort()
    totals = dict(orders)
    out = {}
    seen = set()
    for ln in sorted(lines, key=lambda r: r["seq"]):
        seq = ln["seq"]
        if seq in seen:
            continue
        seen.add(seq)
        cid, oid, q = ln["configuration_id"], ln["order_id"], ln["quantity"]
        price = ln["price_per_unit"]
        cfg = configs.get(cid)
        if price is None or price == 0:
            price = cfg[1] if cfg else None
        pid = cfg[0] if cfg else None
        res = {"outcome": None, "price": None, "batch_id": None, "batch_stock_after": None}
        if q is None or price is None:
            res["outcome"] = "not_null"
        elif oid not in orders or cfg is None:
            res["outcome"] = "foreign_key"
        elif cstock[cid] - q < 0:
            res["outcome"] = "config_stock"
        elif pid in pstock and pstock[pid] - q < 0:
            res["outcome"] = "product_stock"
        else:
            res["outcome"] = "accepted"
            res["price"] = decimal.Decimal(price)
            cstock[cid] -= q
            if pid in pstock:
                pstock[pid] -= q
            totals[oid] = totals[oid] + res["price"] * q
            if allocate:
                for _, bid in by_cfg.get(cid, []):
                    if bstock[bid] >= q:
                        bstock[bid] -= q
                        res["batch_id"] = bid
                        res["batch_stock_after"] = bstock[bid]
                        break
        res["config_stock_after"] = cstock.get(cid) if cfg else None
        res["product_stock_after"] = pstock.get(pid) if cfg else None
        out[seq] = res
    return out, {"products": pstock, "configs": cstock, "batches": bstock, "totals": totals}


def model_from_tables(t, allocate=True):
    products = {r["id"]: r["stock"] for r in t["products"].collect()}
    configs = {r["id"]: (r["product_id"], r["price"], r["stock"])
               for r in t["product_configurations"].collect()}
    batches = {r["id"]: (r["configuration_id"], r["created_at"], r["stock"])
               for r in t["product_items"].collect()}
    orders = {r["id"]: r["total_price"] for r in t["order_headers"].collect()}
    lines = [r.asDict() for r in t["incoming_order_lines"].collect()]
    return post_sequentially(products, configs, batches, orders, lines, allocate)
