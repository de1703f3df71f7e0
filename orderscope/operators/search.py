"""Order search for a whole table of requests: exact id, PO and fuzzy paths,
ranking, the final payload and match reasons.

Fuzzy retrieval never pairs requests with orders or with places. Names, alias,
city, state and zip depend only on an order's (customer, facility) "place", so
tokens are matched with the distinct places through a gram index and scored once
per place. Orders stand in lists: by place or for all places together, by status
or for all, by what else adds to their score, in the order of their ids. A
request scores whole lists and reads the heads of those that can still hold one of
its best. Orders that a token finds by their own ids are looked up one by one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions.text import count_like_hits, drop_stop_words, like_contains, search_blob
from orderscope.operators.substring_index import LONG_GRAMS, substring_matches
from orderscope.schemas import STATUS_PAYLOAD
from orderscope.session import stored_for_joins as stored

MAX_CANDIDATES = 200
RERANK_POOL = 20
PLACE_KEYS = ["customer_account_id", "facility_id"]


def search_index(fct: DataFrame) -> DataFrame:
    """Order-level search rows: the view's fields plus place keys and blob parts."""
    o_text = F.lower(
        F.concat_ws(" ", F.coalesce(F.col("order_id"), F.lit("")), F.coalesce(F.col("purchase_order_id"), F.lit("")))
    )
    place_text = search_blob(
        "customer_name_norm", "facility_name_norm", "facility_name_alt", "facility_city",
        "facility_state", "facility_zip",
    )
    return fct.select(
        "order_id",
        "purchase_order_id",
        *PLACE_KEYS,
        "customer_name",
        "customer_name_norm",
        "facility_name",
        "facility_name_norm",
        "status",
        "order_created_ts",
        "status_last_updated_ts",
        "priority_flag",
        o_text.alias("o_text"),
        place_text.alias("place_text"),
        search_blob(
            "order_id", "purchase_order_id", "customer_name_norm", "facility_name_norm",
            "facility_name_alt", "facility_city", "facility_state", "facility_zip",
        ).alias("search_blob"),
    )


def match_order_id(lookups: DataFrame, fct: DataFrame) -> DataFrame:
    """Exact path: a well-formed id equal (case-sensitive) to an order id, score 100."""
    req = lookups.where(F.col("path") == "exact").select("request_id", "order_id")
    return req.join(fct.select("order_id"), "order_id").select(
        "request_id", "order_id", F.lit(100.0).alias("score")
    )


def orders_of_purchase_orders(lookups: DataFrame, order_fact: DataFrame) -> DataFrame:
    """All versions of the orders of which some version carries a PO that is asked for.

    Hash tables of the asked POs and the orders found are enough, so that no task
    sorts its share of all orders."""
    asked = lookups.where(F.col("path") == "po").select("purchase_order_id").distinct()
    found = order_fact.join(asked.hint("shuffle_hash"), "purchase_order_id", "left_semi").select(F.col("order_id").alias("found_id")).distinct()
    return order_fact.join(found.hint("shuffle_hash"), F.col("order_id").eqNullSafe(F.col("found_id")), "left_semi")


def match_purchase_order(lookups: DataFrame, fct: DataFrame, k: int = MAX_CANDIDATES) -> DataFrame:
    """PO path: orders with an equal PO, first ``k`` by order id, score 90.

    The first orders are found once per PO, however many requests ask for it."""
    req = lookups.where(F.col("path") == "po").select("request_id", "purchase_order_id")
    asked = req.select("purchase_order_id").distinct().hint("shuffle_hash")
    w = Window.partitionBy("purchase_order_id").orderBy("order_id")
    first = (
        fct.select("order_id", "purchase_order_id").join(asked, "purchase_order_id", "left_semi")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
    )
    return req.join(first, "purchase_order_id").select(
        "request_id", F.col("rank").cast("int").alias("rank"), "order_id", F.lit(90.0).alias("score")
    )


def fuzzy_requests(lookups: DataFrame) -> DataFrame:
    """Fuzzy-path requests with their capped token lists and gate kind."""
    req = lookups.where(F.col("path") == "fuzzy").select(
        "request_id",
        F.slice("facility_tokens", 1, 5).alias("ftoks"),
        F.slice("customer_tokens", 1, 5).alias("ctoks"),
        F.slice("free_text_tokens", 1, 8).alias("ttoks"),
        "status",
        "date_start",
        "date_end",
    )
    req = req.withColumn("ktoks", drop_stop_words("ttoks"))
    gate = (
        F.when((F.size("ftoks") > 0) | (F.size("ctoks") > 0), "name")
        .when(F.size("ktoks") > 0, "blob")
        .otherwise("none")
    )
    return req.withColumn("gate", gate)


def window_filter(req_prefix: str = "") -> Column:
    """Date window (both ends at 00:00) and status equality of a request on an order."""
    ds = F.col(f"{req_prefix}date_start")
    de = F.col(f"{req_prefix}date_end")
    st = F.col(f"{req_prefix}status")
    created = F.col("order_created_ts")
    c = F.lit(True)
    c = c & (ds.isNull() | (created >= ds.cast("timestamp_ntz")))
    c = c & (de.isNull() | (created <= de.cast("timestamp_ntz")))
    c = c & (st.isNull() | (F.lower(F.col("status")) == st))
    return c


#: Parts of order ids and POs that so many orders share that they are kept as bits of
#: the order, at most, and how they are found: orders looked at, and how many hold one.
COMMON_TOKENS, SAMPLE, SAMPLE_HITS = 30, 2000, 20
ANY = "*"
#: What recent and priority orders have on top at most.
MOST_BONUS = 8
#: What the tokens of each part of a request are looked for in.
PLACE_TEXTS = {"ftoks": "facility_name_norm", "ctoks": "customer_name_norm", "place_toks": "place_text"}
#: Tokens that hit more places than this are scored once for all requests that share them.
SHARED_PLACES = 100
#: Days in the blocks that date windows are made up of.
BLOCKS = (1, 8, 64)


def _asks(fuzzy: DataFrame) -> DataFrame:
    """Fuzzy requests with a key that those share which ask for the same."""
    return fuzzy.withColumn("ask", F.unhex(F.sha2(F.to_json(F.struct("ftoks", "ctoks", "ttoks", "status", "date_start", "date_end"), {"ignoreNullFields": "false"}), 256)))


def _order_level_tokens(index: DataFrame) -> str:
    """Pattern of the tokens that may need an order's own text: those of digits and
    the few other characters that order ids and POs hold, and all with a wildcard,
    which can also match the space between a PO and the customer name."""
    others = F.explode(F.split(F.regexp_replace("o_text", "[0-9\\s]", ""), ""))
    found = sorted(r[0] for r in index.select(others.alias("c")).distinct().collect() if r[0])
    return "_|^[0-9" + "".join(f"\\x{{{ord(c):X}}}" for c in found) + "]+$"


def _common_tokens(index: DataFrame) -> list[str]:
    """Parts of ids that many orders share, judged by a sample. The choice decides
    how an order is found, not whether."""
    parts = index.orderBy(F.xxhash64("order_id")).limit(SAMPLE).select(F.explode(F.array_distinct(F.regexp_extract_all("o_text", F.lit("[a-z0-9]+"), F.lit(0)))).alias("token"))
    held = parts.groupBy("token").count().where(F.col("count") >= SAMPLE_HITS)
    return [r.token for r in held.orderBy(F.desc("count"), "token").limit(COMMON_TOKENS).collect()]


def _keyed(asks: DataFrame, orders: OrderLists) -> DataFrame:
    """Requests with what their tokens look orders up by."""
    common = orders.common
    rest = lambda tokens: F.filter(tokens, lambda t: ~t.isin(common)) if common else F.col(tokens)
    bits = F.array(*(F.struct(F.lit(t).alias("token"), F.lit(1 << i).alias("bit")) for i, t in enumerate(common))).cast("array<struct<token:string,bit:int>>")
    said = F.transform(bits, lambda b: F.struct(
        b["bit"].alias("bit"), F.size(F.filter("ttoks", lambda t: t == b["token"])).alias("n"), F.array_contains("ktoks", b["token"]).alias("key"),
    ))
    total = lambda value: F.aggregate("said", F.lit(0), lambda acc, c: acc + value(c))
    return asks.withColumns({
        "place_toks": rest("ttoks"), "place_keys": rest("ktoks"), "status_key": F.coalesce("status", F.lit(ANY)), "said": F.filter(said, lambda c: c["n"] > 0),
    }).withColumns({
        "opening": F.when(F.col("gate") == "blob", total(lambda c: F.when(c["key"], c["bit"]).otherwise(0))).otherwise(0),
        "most_own": 5 * total(lambda c: c["n"]), "split": F.size("said") > 0,
    })


def _token_places(asks: DataFrame, places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Places that each token hits, as (part, token, place), and the tokens of each request
    that hit any, with whether more than `SHARED_PLACES` places share them."""
    found = [
        substring_matches(asks.select(F.explode(part).alias("token")), places.select("place", F.col(text).alias("text")), ["place"]).select(F.lit(part).alias("part"), "token", "place")
        for part, text in PLACE_TEXTS.items()
    ]
    found = stored(found[0].unionByName(found[1]).unionByName(found[2]), "token_places")
    spread = found.groupBy("part", "token").agg((F.count("*") > SHARED_PLACES).alias("shared"))
    return found, stored(_words(asks).join(spread, ["part", "token"]), "request_words")


def _words(asks: DataFrame) -> DataFrame:
    parts = [F.transform(part, lambda t: F.struct(F.lit(part).alias("part"), t.alias("token"))) for part in PLACE_TEXTS]
    return asks.select("ask", F.explode(F.concat(*parts)).alias("word")).select("ask", "word.*")


def _with_group(asks: DataFrame, words: DataFrame, common: list[str]) -> DataFrame:
    """Requests with the tokens of theirs that many places or orders share, and a key of the
    `group` of requests that have the same ones, whatever else and whichever days they ask for."""
    shared = words.where("shared").groupBy("ask").agg(F.sort_array(F.collect_list(F.struct("part", "token"))).alias("words"))
    of_part = lambda part: F.coalesce(F.transform(F.filter("words", lambda w: w["part"] == part), lambda w: w["token"]), F.array().cast("array<string>"))
    in_orders = F.array_sort(F.filter("ttoks", lambda t: t.isin(common))) if common else F.array().cast("array<string>")
    same = F.struct("gate", "status", "dated", "group_ftoks", "group_ctoks", "group_ttoks")
    return (
        asks.join(shared, "ask", "left")
        .withColumns({"group_ftoks": of_part("ftoks"), "group_ctoks": of_part("ctoks"), "group_ttoks": F.concat(of_part("place_toks"), in_orders)})
        .withColumn("group", F.unhex(F.sha2(F.to_json(same, {"ignoreNullFields": "false"}), 256))).drop("words")
    )


def _groups(asks: DataFrame) -> DataFrame:
    """The groups as requests of their own, for all days."""
    return asks.select(
        F.col("group").alias("ask"), "gate", "status", "dated", *(F.col(f"group_{c}").alias(c) for c in ("ftoks", "ctoks", "ttoks")),
        drop_stop_words("group_ttoks").alias("ktoks"), *(F.lit(None).cast("date").alias(c) for c in ("date_start", "date_end")),
    ).dropDuplicates(["ask"])


def _place_points(asks: DataFrame, pairs: DataFrame, places: DataFrame) -> DataFrame:
    """Requests with the places paired with them, their points there and whether they open the gate.

    Name hits and hits in the place's part of the blob are the same for all
    orders of a place, so they are scored once per place. Where orders of any
    place may pass the gate, all places together are one more, without points."""
    hits = lambda tokens, text: count_like_hits(F.col(tokens), F.col(text))
    named = {part: hits(part, text) for part, text in PLACE_TEXTS.items()}
    opens = (named["ftoks"] + named["ctoks"] > 0) | (F.col("gate") == "blob") & (hits("place_keys", "place_text") > 0)
    scored = asks.join(pairs, "ask").join(places, "place").withColumns({
        "points": 20 * named["ftoks"] + 15 * named["ctoks"] + 5 * named["place_toks"], "opens": opens.cast("int"),
    }).drop(*PLACE_TEXTS.values())
    anywhere = asks.where("grouped and (gate = 'none' or opening != 0)").withColumns({"place": F.lit(ANY), "points": F.lit(0), "opens": F.lit(0)})
    return scored.unionByName(anywhere).where("opens = 1 or gate = 'none' or opening != 0")


def _best(scored: DataFrame, k: int) -> DataFrame:
    """The first ``k`` orders of each request; the higher one of several scores counts."""
    w = Window.partitionBy("ask").orderBy(F.col("score").desc(), F.col("order_id").asc())
    best = scored.groupBy("ask", "order_id").agg(F.max("score").alias("score"))
    return best.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def _best_of_blocks(scored: DataFrame, k: int) -> DataFrame:
    """The first ``k`` orders of each group in each block of days, and those of each midnight."""
    day = F.unix_date("day")
    blocks = F.array(*(F.struct(F.lit(n).alias("length"), F.floor(day / n).cast("int").alias("block")) for n in BLOCKS))
    midnight = F.when(F.col("midnight"), F.array(F.struct(F.lit(0).alias("length"), day.alias("block")))).otherwise(F.array().cast("array<struct<length:int,block:int>>"))
    w = Window.partitionBy("ask", "length", "block").orderBy(F.col("score").desc(), F.col("order_id").asc())
    return (
        scored.groupBy("ask", "order_id", "day", "midnight").agg(F.max("score").alias("score"))
        .select("ask", "order_id", "score", F.explode(F.concat(blocks, midnight)).alias("b")).select("ask", "order_id", "score", "b.*")
        .withColumn("nth", F.row_number().over(w)).where(F.col("nth") <= k).select(F.col("ask").alias("group"), "length", "block", "order_id", "score")
    )


def _blocks_of_window(days: tuple[dt.date, dt.date]) -> Column:
    """The fewest blocks that make up a request's date window, whose last day counts at midnight only."""
    after = F.unix_date(F.lit(days[1])) + 1
    start = F.unix_date(F.greatest(F.col("date_start"), F.lit(days[0])))
    end = F.least(F.unix_date("date_end"), after)
    parts = [F.when(F.col("date_end").isNotNull(), F.array(F.struct(F.lit(0).alias("length"), F.unix_date("date_end").alias("block"))))]
    for n, longer in zip(BLOCKS, (*BLOCKS[1:], None)):
        first, last = F.ceil(start / n).cast("int"), (F.floor(end / n) - 1).cast("int")
        blocks = F.when(first <= last, F.sequence(first, last))
        if longer:
            inside = lambda i: (F.floor(i * n / longer) * longer >= start) & ((F.floor(i * n / longer) + 1) * longer <= end)
            blocks = F.filter(blocks, lambda i: ~inside(i))
        parts.append(F.transform(blocks, lambda i: F.struct(F.lit(n).alias("length"), i.alias("block"))))
    return F.flatten(F.array_compact(F.array(*parts)))


def _lists(index: DataFrame, k: int, *by: str) -> tuple[DataFrame, DataFrame]:
    """Lists of orders that score alike, as (sizes, heads): an order stands in that
    of its place and that of all places, each for its status and for all, and each
    `split` by the common tokens in the order or not."""
    keys = [
        F.struct(F.expr(p).alias("place"), F.expr(s).alias("status_key"), F.lit(split).alias("split"), F.expr("own" if split else "0").alias("own"))
        for p in ("place", f"'{ANY}'") for s in ("status_key", f"'{ANY}'") for split in (True, False)
    ]
    listed = index.select("order_id", "bonus", *by, F.explode(F.array(*keys)).alias("list")).select("order_id", "list.*", "bonus", *by)
    same = ["place", "status_key", "split", "bonus", "own", *by]
    sizes = listed.groupBy(*same).agg(F.count("*").alias("n"), F.min("order_id").alias("first_id"), F.max("order_id").alias("last_id"))
    nth = F.row_number().over(Window.partitionBy(*same).orderBy("order_id"))
    return sizes, listed.withColumn("nth", nth).where(F.col("nth") <= k).drop("nth")


def _near_places(asked: DataFrame, sizes: DataFrame, k: int) -> DataFrame:
    """Asked places without those that even their best orders cannot lift to the
    points of the places that have ``k`` orders already."""
    totals = sizes.where("not split").groupBy("place", "status_key").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("ask").orderBy(F.desc("points"))
    full = (
        asked.where(f"place != '{ANY}' and (opens = 1 or gate = 'none')").join(totals, ["place", "status_key"]).groupBy("ask", "points").agg(F.sum("n").alias("n"))
        .withColumn("upto", F.sum("n").over(order)).where(F.col("upto") >= k).groupBy("ask").agg(F.max("points").alias("full"))
    )
    return asked.join(full, "ask", "left").where(F.col("full").isNull() | (F.col("points") + MOST_BONUS + F.col("most_own") >= F.col("full"))).drop("full")


def _safe_ends(scored: DataFrame, k: int) -> DataFrame:
    """Per ask the score (negative) and last id of the list with which ``k`` orders are
    safe: whatever comes after both cannot be a result. The lists of all places
    overlap the others and are added up on their own."""
    order = Window.partitionBy("ask", F.col("place") == ANY).orderBy("down", "last_id")
    return scored.withColumn("upto", F.sum("n").over(order)).where(F.col("upto") >= k).groupBy("ask").agg(F.min(F.struct("down", "last_id")).alias("safe"))


@dataclass
class OrderLists:
    """What searches need to know of the orders, as stored tables. It depends on the
    orders alone, so one set serves any number of request tables or micro-batches."""

    index: DataFrame
    places: DataFrame
    sizes: DataFrame
    heads: DataFrame
    of_days: DataFrame
    common: list[str]
    by_order: str
    days: tuple[dt.date, dt.date]
    k: int


def order_lists(fct: DataFrame, as_of: dt.datetime, k: int = MAX_CANDIDATES) -> OrderLists:
    """Store the orders and the lists that requests for their best ``k`` read."""
    recent = F.datediff(F.lit(as_of.date()), F.to_date("status_last_updated_ts")) <= 30
    bonus = F.when(F.coalesce(recent, F.lit(False)), 5).otherwise(0) + F.when(F.coalesce("priority_flag", F.lit(False)), 3).otherwise(0)
    plain = search_index(fct)
    common = _common_tokens(plain)
    index = stored(plain.withColumns({
        "bonus": bonus, "status_key": F.lower("status"), "place": F.concat_ws("|", *PLACE_KEYS), "day": F.to_date("order_created_ts"),
        "midnight": F.col("order_created_ts") == F.to_date("order_created_ts").cast("timestamp_ntz"),
        "own": _bits(common, lambda t: like_contains(F.col("search_blob"), F.lit(t))),
    }), "search_index")
    sizes, heads = _lists(index, k)
    _, of_days = _lists(index, k, "day", "midnight")
    places = index.select("place", "customer_name_norm", "facility_name_norm", "place_text").distinct()
    return OrderLists(
        index, stored(places, "places"), stored(sizes, "list_sizes"), stored(heads, "list_heads"),
        stored(of_days.withColumn("month", F.trunc("day", "month")), "day_lists"), common, _order_level_tokens(index), tuple(index.agg(F.min("day"), F.max("day")).first()), k,
    )


def _bits(tokens: list[str], holds: Callable[[str], Column]) -> Column:
    return sum((F.when(holds(t), 1 << i).otherwise(0) for i, t in enumerate(tokens)), F.lit(0))


def retrieve_candidates(lookups: DataFrame, orders: OrderLists, prune: bool = True) -> DataFrame:
    """Fuzzy path: gate, filter and score orders; best ``k`` per request by
    score descending, then order id.

    Words that many places share, such as "hospital", are not looked up for each
    request: a request takes the best orders of all requests with the same such
    words, and scores by itself only the places that its rarer words hit.

    Orders of one list have the same score for a request, but for rare tokens in
    their own ids, so its first ``k`` by id are enough. Requests with a date window
    read the lists of single days, by month. Orders with a rare token in their
    ids are scored by themselves; the higher one of two scores counts, as a list
    leaves such hits out. ``prune=False`` also reads lists that come after the
    point where ``k`` results are safe. Requests that ask for the same are
    answered once.
    """
    index, sizes, common, k = orders.index, orders.sizes, orders.common, orders.k
    fuzzy = stored(_asks(fuzzy_requests(lookups)), "fuzzy_requests")
    asks = _keyed(fuzzy.drop("request_id").dropDuplicates(["ask"]), orders).withColumns({
        "rare_toks": F.filter("place_toks", lambda t: t.rlike(orders.by_order)),
        "dated": F.col("date_start").isNotNull() | F.col("date_end").isNotNull(),
    })
    asks = stored(asks, "keyed_requests")
    found, words = _token_places(asks, orders.places)
    asks = stored(_with_group(asks, words, common), "asks")
    groups = stored(_keyed(_groups(asks), orders), "groups")

    own_points = F.aggregate("said", F.lit(0), lambda acc, c: acc + F.when(F.col("own").bitwiseAND(c["bit"]) != 0, c["n"]).otherwise(0))
    status_points = F.when(F.col("status").isNotNull(), 25).otherwise(0)
    score = F.col("points") + F.col("bonus") + status_points + 5 * own_points
    opened = (F.col("opens") == 1) | (F.col("gate") == "none") | (F.col("opening").bitwiseAND(F.col("own")) != 0)
    all_asks = asks.select(*groups.columns, F.lit(False).alias("grouped")).unionByName(groups.withColumn("grouped", F.lit(True)))
    pairs = words.where("not shared").select("ask", "part", "token").unionByName(_words(groups)).join(found, ["part", "token"]).select("ask", "place").distinct()
    asked = stored(_place_points(all_asks, pairs, orders.places).drop("ftoks", "ctoks", "ttoks", "ktoks", "place_toks", "place_keys"), "asked_places")

    undated = asked.where("not dated")
    if prune:
        undated = _near_places(undated, sizes, k)
    scored = undated.join(sizes, ["place", "status_key", "split"]).where(opened).select(
        "ask", "place", "status_key", "split", "bonus", "own", "n", "first_id", "last_id", (-score).alias("down")
    )
    if prune:
        scored = stored(scored, "scored_lists")
        scored = scored.join(_safe_ends(scored, k), "ask", "left")
    else:
        scored = scored.withColumn("safe", F.lit(None).cast("struct<down:int,last_id:string>"))
    within = lambda order_id: F.col("safe").isNull() | (F.struct("down", F.col(order_id).alias("last_id")) <= F.col("safe"))
    undated = scored.where(within("first_id")).join(orders.heads, ["place", "status_key", "split", "bonus", "own"]).where(within("order_id")).select("ask", "order_id", (-F.col("down")).alias("score"))
    readers = asks.where("not dated").select(F.col("ask").alias("reader"), F.explode(F.array("ask", "group")).alias("ask"))
    undated = readers.join(_best(undated, k), "ask").select(F.col("reader").alias("ask"), "order_id", "score")

    start, end = F.greatest(F.col("date_start"), F.lit(orders.days[0])), F.least(F.col("date_end"), F.lit(orders.days[1]))
    months = F.explode(F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("interval 1 month")))
    in_time = (F.col("date_start").isNull() | (F.col("day") >= F.col("date_start"))) & (
        F.col("date_end").isNull() | (F.col("day") < F.col("date_end")) | (F.col("day") == F.col("date_end")) & F.col("midnight")
    )
    of_time = lambda asked: (
        asked.where(start <= end).withColumn("month", months)
        .join(orders.of_days, ["place", "status_key", "split", "month"]).where(in_time & opened)
        .select("ask", "order_id", "day", "midnight", score.alias("score"))
    )
    windows = asks.where("dated").where(start <= end).select("ask", "group", F.explode(_blocks_of_window(orders.days)).alias("b")).select("ask", "group", "b.*")
    blocks = _best_of_blocks(of_time(asked.where("dated and grouped")), k)
    dated = of_time(asked.where("dated and not grouped")).select("ask", "order_id", "score").unionByName(
        windows.join(blocks, ["group", "length", "block"]).select("ask", "order_id", "score")
    )

    rare = asks.select("ask", F.explode("rare_toks").alias("token"))
    # A wildcard may reach from the end of the PO into the place's text.
    border = asks.select(F.max(F.array_max(F.transform(F.filter("rare_toks", lambda t: F.contains(t, F.lit("_"))), F.length)))).first()[0] or 0
    own_texts = index.select("order_id", F.substring("search_blob", F.lit(1), F.length("o_text") + border).alias("text"))
    found = rare.join(substring_matches(rare, own_texts, ["order_id"], sizes=LONG_GRAMS), "token")
    hits = lambda tokens, text: count_like_hits(F.col(tokens), F.col(text))
    named, keyed = hits("ftoks", "facility_name_norm") + hits("ctoks", "customer_name_norm") > 0, hits("ktoks", "search_blob") > 0
    alone = (
        found.select("ask", "order_id").distinct().join(asks.withColumnRenamed("status", "r_status").withColumnsRenamed({"date_start": "r_date_start", "date_end": "r_date_end"}).drop("status_key"), "ask")
        .join(index, "order_id").where(window_filter("r_") & F.when(F.col("gate") == "name", named).when(F.col("gate") == "blob", keyed).otherwise(True))
        .select("ask", "order_id", (
            F.col("bonus") + F.when(F.col("r_status").isNotNull(), 25).otherwise(0) + 20 * hits("ftoks", "facility_name_norm")
            + 15 * hits("ctoks", "customer_name_norm") + 5 * hits("ttoks", "search_blob")
        ).alias("score"))
    )
    best = _best(undated.unionByName(dated).unionByName(alone), k).withColumn("score", F.col("score").cast("double"))
    return fuzzy.select("request_id", "ask").join(best, "ask").select("request_id", "rank", "order_id", "score")


def all_candidates(lookups: DataFrame, fct: DataFrame, orders: OrderLists) -> DataFrame:
    """Candidates of every lookup request on its path, with rank and path."""
    exact = match_order_id(lookups, fct).select(
        "request_id", F.lit(1).alias("rank"), "order_id", "score", F.lit("exact").alias("path")
    )
    po = match_purchase_order(lookups, fct, orders.k).withColumn("path", F.lit("po"))
    fuzzy = retrieve_candidates(lookups, orders).withColumn("path", F.lit("fuzzy"))
    return exact.unionByName(po).unionByName(fuzzy)


def candidate_counts(lookups: DataFrame, candidates: DataFrame) -> DataFrame:
    counts = candidates.groupBy("request_id").agg(F.count(F.lit(1)).alias("n"))
    return lookups.select("request_id", "path").join(counts, "request_id", "left").select(
        "request_id", "path", F.coalesce("n", F.lit(0)).cast("bigint").alias("candidate_count")
    )


def rerank_pool(lookups: DataFrame, candidates: DataFrame, size: int = RERANK_POOL) -> DataFrame:
    """First ``size`` fuzzy candidates of each request, in rank order."""
    pool = (
        candidates.where((F.col("path") == "fuzzy") & (F.col("rank") <= size))
        .groupBy("request_id")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "order_id"))).alias("_p"))
        .select("request_id", F.transform("_p", lambda x: x["order_id"]).alias("pool_ids"))
    )
    return pool.join(lookups.select("request_id", "top_n"), "request_id")


def default_rerank(pool: DataFrame) -> DataFrame:
    """The offline rerank: keep pool order, no rationale."""
    return pool.select(
        "request_id",
        F.slice("pool_ids", 1, F.col("top_n")).alias("ranked_ids"),
        F.create_map().cast("map<string,string>").alias("rationale"),
    )


def choose_top_n(lookups: DataFrame, candidates: DataFrame, reranked: DataFrame | None) -> DataFrame:
    """Chosen ids per request in final order, with the candidate score.

    Exact paths take the first top_n candidates; fuzzy requests take their
    reranked ids (score order when the rerank gave none).  Returns
    ``request_id, pos, order_id, score, rationale_text, path``.
    """
    top = lookups.select("request_id", "top_n")
    exact = (
        candidates.where(F.col("path") != "fuzzy")
        .join(top, "request_id")
        .where(F.col("rank") <= F.col("top_n"))
        .select("request_id", F.col("rank").alias("pos"), "order_id", "score", F.lit(None).cast("string").alias("rationale_text"), "path")
    )
    fuzzy = candidates.where(F.col("path") == "fuzzy").join(top, "request_id")
    if reranked is None:
        chosen_fuzzy = fuzzy.where(F.col("rank") <= F.col("top_n")).select(
            "request_id", F.col("rank").alias("pos"), "order_id", "score",
            F.lit(None).cast("string").alias("rationale_text"), "path",
        )
    else:
        ids = reranked.select(
            "request_id", F.posexplode("ranked_ids").alias("pos0", "order_id"), "rationale"
        ).select(
            "request_id", (F.col("pos0") + 1).alias("pos"), "order_id",
            F.element_at("rationale", F.col("order_id")).alias("rationale_text"),
        )
        has_ids = reranked.where(F.size("ranked_ids") > 0).select("request_id")
        from_rerank = ids.join(fuzzy.select("request_id", "order_id", "score", "path"), ["request_id", "order_id"])
        fallback = (
            fuzzy.join(has_ids, "request_id", "left_anti")
            .where(F.col("rank") <= F.col("top_n"))
            .select("request_id", F.col("rank").alias("pos"), "order_id", "score",
                    F.lit(None).cast("string").alias("rationale_text"), "path")
        )
        chosen_fuzzy = from_rerank.select("request_id", "pos", "order_id", "score", "rationale_text", "path").unionByName(fallback)
    return exact.unionByName(chosen_fuzzy)


def final_matches(chosen: DataFrame, view: DataFrame) -> DataFrame:
    """Payload of the chosen ids in chosen order; ids missing from the view are
    skipped and later ranks close up."""
    payload = view.select(*STATUS_PAYLOAD)
    joined = chosen.join(payload, "order_id")
    w = Window.partitionBy("request_id").orderBy("pos")
    ranked = joined.withColumn("rank", F.row_number().over(w).cast("int"))
    cols = [c for c in STATUS_PAYLOAD if c != "order_id"]
    return ranked.select(
        "request_id", "rank", "order_id", F.round("score", 2).cast("double").alias("match_score"),
        *cols, "rationale_text", "path",
    )


def match_reasons(matches: DataFrame, lookups: DataFrame) -> DataFrame:
    """Reasons per match: exact-path flag, rationale, first facility and first
    customer token found in the lower-cased name, else a generic reason."""
    toks = lookups.select("request_id", "facility_tokens", "customer_tokens")
    m = matches.join(toks, "request_id", "left")
    fac = F.lower(F.col("facility_name"))
    cust = F.lower(F.col("customer_name"))
    first_fac = F.get(F.filter(F.coalesce("facility_tokens", F.array()), lambda t: F.coalesce(F.instr(fac, t) > 0, F.lit(False))), 0)
    first_cust = F.get(F.filter(F.coalesce("customer_tokens", F.array()), lambda t: F.coalesce(F.instr(cust, t) > 0, F.lit(False))), 0)
    reasons = F.array_compact(
        F.array(
            F.when(F.col("path") != "fuzzy", F.lit("Exact ID match")),
            F.col("rationale_text"),
            F.when(first_fac.isNotNull(), F.concat(F.lit("Facility token match: '"), first_fac, F.lit("'"))),
            F.when(first_cust.isNotNull(), F.concat(F.lit("Customer name match: '"), first_cust, F.lit("'"))),
        )
    )
    reasons = F.when(F.size(reasons) > 0, reasons).otherwise(F.array(F.lit("Candidate score match")))
    return m.withColumn("reasons", reasons)
