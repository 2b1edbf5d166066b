"""Reference SQL (DuckDB) for queries whose result plain SQL can state.

Each constant computes the same result as the query of the same name over views named
after the landed tables. Rounding is written out as integer arithmetic (half away from
zero on the exact value), since DuckDB's decimal avg and division return doubles.
"""


def _round_ratio(num: str, den: str, scale: int) -> str:
    """SQL for num/den (both integer-valued) rounded half away from zero to `scale` places."""
    n = f"(CAST(({num}) AS HUGEINT) * {10 ** scale})"
    d = f"CAST(({den}) AS HUGEINT)"
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    return (f"(CASE WHEN {d} = 0 THEN NULL "
            f"ELSE CAST(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END AS DOUBLE) / {10 ** scale} END)")


def _cents(x: str) -> str:
    return f"CAST(({x}) * 100 AS HUGEINT)"


def _mean(x: str, scale: int = 2) -> str:
    """Exact mean of the non-null values of a money column, rounded."""
    return _round_ratio(f"sum({_cents(x)})", f"count({x}) * 100", scale)


_LABEL = "replace(replace(subcategory, 'mocas-roupas-', ''), '-', ' ')"
_DISCOUNTED_MEAN = _mean("CASE WHEN has_discount THEN discount_pct END")


def _overview(where: str = "") -> str:
    return f"""
    count(*) AS n_listings, {_mean('price')} AS avg_price, min(price) AS min_price, max(price) AS max_price,
    CAST(sum(CASE WHEN has_discount THEN 1 END) AS BIGINT) AS n_discounted,
    {_DISCOUNTED_MEAN} AS avg_discount_pct,
    CAST(sum(CASE WHEN is_used THEN 1 END) AS BIGINT) AS n_used,
    CAST(sum(CASE WHEN free_shipping THEN 1 END) AS BIGINT) AS n_free_shipping"""


_DEDUPED = """(SELECT * FROM listing_rows QUALIFY row_number() OVER (
    PARTITION BY listing_id ORDER BY run_id, category_ord, page, pos) = 1)"""

MARKET_OVERVIEW_SQL = f"SELECT {_overview()} FROM listing_rows"

MARKET_OVERVIEW_DEDUPED_SQL = f"SELECT {_overview()} FROM {_DEDUPED}"

MARKET_OVERVIEW_BY_CATEGORY_SQL = f"SELECT category, {_overview()} FROM listing_rows GROUP BY category"

MARKET_OVERVIEW_BY_RUN_SQL = f"""
SELECT o.*, r.started_at FROM (SELECT run_id, {_overview()} FROM listing_rows GROUP BY run_id) o
LEFT JOIN collect_runs r USING (run_id)"""


def _performance(source: str) -> str:
    return f"""
SELECT subcategory, {_LABEL} AS subcategory_label, count(*) AS n_listings, {_mean('price')} AS avg_price,
       min(price) AS min_price, max(price) AS max_price,
       count(*) FILTER (WHERE has_discount) AS n_discounted, {_DISCOUNTED_MEAN} AS avg_discount_pct
FROM {source} GROUP BY subcategory"""


SUBCATEGORY_PERFORMANCE_SQL = _performance("listing_rows")
SUBCATEGORY_PERFORMANCE_DEDUPED_SQL = _performance(_DEDUPED)

SUBCATEGORY_PRICES_SQL = f"""
SELECT subcategory, count(*) AS n_listings, {_mean('price')} AS avg_price, max(price) AS max_price
FROM listing_rows GROUP BY subcategory"""

_BRAND_FIGURES = f"""
    count(*) AS n_listings, count(*) FILTER (WHERE has_discount) AS n_discounted,
    {_mean('list_price')} AS avg_list_price, {_mean('price')} AS avg_price,
    {_DISCOUNTED_MEAN} AS avg_discount_pct,
    {_round_ratio(f"sum({_cents('list_price')}) * count(price) - sum({_cents('price')}) * count(list_price)",
                  "count(list_price) * count(price) * 100", 2)} AS avg_saving"""
_BRANDED = "brand IS NOT NULL AND brand <> 'sem marca'"

BRAND_DISCOUNTS_SQL = f"""
SELECT brand, {_BRAND_FIGURES} FROM listing_rows WHERE {_BRANDED} GROUP BY brand
ORDER BY avg_discount_pct DESC NULLS LAST, brand LIMIT 10"""

BRAND_DISCOUNTS_BY_CATEGORY_SQL = f"""
SELECT category, brand, n_listings, n_discounted, avg_list_price, avg_price, avg_discount_pct, avg_saving FROM (
  SELECT category, brand, {_BRAND_FIGURES} FROM listing_rows WHERE {_BRANDED} GROUP BY category, brand)
QUALIFY row_number() OVER (PARTITION BY category ORDER BY avg_discount_pct DESC NULLS LAST, brand) <= 10"""

CONDITION_COMPARISON_SQL = f"""
SELECT is_used, CASE WHEN is_used THEN 'used' ELSE 'new' END AS condition, count(*) AS n_listings,
       {_mean('price')} AS avg_price, {_mean('discount_pct')} AS avg_discount_pct,
       count(*) FILTER (WHERE has_discount) AS n_discounted
FROM listing_rows GROUP BY is_used"""

_DEAREST = """row_number() OVER (PARTITION BY subcategory ORDER BY price DESC NULLS LAST,
    listing_id ASC NULLS LAST, run_id, category_ord, page, pos)"""

PRICIEST_PER_SUBCATEGORY_SQL = f"""
SELECT subcategory, {_LABEL} AS subcategory_label, listing_id, title, brand, price, size
FROM listing_rows QUALIFY {_DEAREST} = 1"""

PRICE_RANK_SQL = f"""
SELECT subcategory, listing_id, title, brand, price, CAST({_DEAREST} AS INTEGER) AS price_rank
FROM listing_rows QUALIFY price_rank = 1"""

_WITH_MEAN = f"""(SELECT l.*, s.s AS _s, s.c AS _c, {_cents('l.price')} * s.c AS _pc
  FROM listing_rows l JOIN (SELECT subcategory, sum({_cents('price')}) AS s, count(price) AS c
                            FROM listing_rows GROUP BY subcategory) s
  ON l.subcategory IS NOT DISTINCT FROM s.subcategory)"""
_GAP_COLUMNS = f"""{_round_ratio('_s', '_c * 100', 2)} AS subcategory_avg,
  {_round_ratio('_pc - _s', '_c * 100', 2)} AS price_gap,
  {_round_ratio('(_pc - _s) * 100', '_s', 1)} AS pct_vs_mean,
  CASE WHEN _pc * 10 < _s * 7 THEN 'far_below' WHEN _pc < _s THEN 'below'
       WHEN _pc * 10 < _s * 13 THEN 'average' ELSE 'above' END AS price_band"""

PRICE_OPPORTUNITIES_SQL = f"""
SELECT listing_id, title, brand, price, subcategory_avg, price_gap, pct_vs_mean, price_band FROM (
  SELECT *, {_GAP_COLUMNS} FROM {_WITH_MEAN})
ORDER BY pct_vs_mean ASC NULLS FIRST, listing_id ASC NULLS FIRST, run_id, category_ord, page, pos LIMIT 10"""

PRICE_OPPORTUNITIES_PER_SUBCATEGORY_SQL = f"""
SELECT subcategory, CAST(row_number() OVER (PARTITION BY subcategory ORDER BY pct_vs_mean,
         listing_id ASC NULLS FIRST, run_id, category_ord, page, pos) AS INTEGER) AS opp_rank,
       listing_id, title, brand, price, subcategory_avg, pct_vs_mean, price_band
FROM (SELECT *, {_GAP_COLUMNS} FROM {_WITH_MEAN}) WHERE pct_vs_mean IS NOT NULL
QUALIFY opp_rank <= 3"""

PRICE_GAPS_SQL = f"""
SELECT listing_id, title, brand, price, subcategory_avg, price_gap FROM (SELECT *, {_GAP_COLUMNS} FROM {_WITH_MEAN})"""


def _deal_score(tiers: str) -> str:
    return (f"round(discount_pct * 0.6 + ({tiers}) + CASE WHEN is_used = false THEN 10 ELSE 0 END, 1)")


_SCORE = _deal_score("CASE WHEN price < 100 THEN 30 WHEN price < 200 THEN 20 WHEN price < 500 THEN 10 ELSE 0 END")
_SIMPLE_SCORE = _deal_score("CASE WHEN price < 100 THEN 30 ELSE 10 END")
_BEST = "deal_score DESC NULLS LAST, listing_id ASC NULLS FIRST, run_id, category_ord, page, pos"

TOP_DEALS_SQL = f"""
SELECT listing_id, title, brand, price, discount_pct, size, {_SCORE} AS deal_score
FROM listing_rows WHERE has_discount ORDER BY {_BEST} LIMIT 8"""

TOP_DEALS_PER_CATEGORY_SQL = f"""
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY {_BEST}) AS INTEGER) AS deal_rank,
       listing_id, title, brand, price, discount_pct, size, deal_score
FROM (SELECT *, {_SCORE} AS deal_score FROM listing_rows WHERE has_discount) QUALIFY deal_rank <= 8"""

RANK_DEALS_SQL = f"""
SELECT listing_id, title, brand, price, discount_pct, {_SIMPLE_SCORE} AS deal_score
FROM listing_rows WHERE has_discount"""

CATEGORY_PRICE_INDEX_SQL = f"""
WITH c AS (SELECT category, count(*) AS n, sum({_cents('price')}) AS s, count(price) AS k
           FROM listing_rows GROUP BY category),
     m AS (SELECT sum({_cents('price')}) AS ms, count(price) AS mk FROM listing_rows)
SELECT category, n AS n_listings, {_round_ratio('s', 'k * 100', 2)} AS avg_price,
       {_round_ratio('ms', 'mk * 100', 2)} AS market_avg_price,
       {_round_ratio('s * mk', 'k * ms', 2)} AS price_index
FROM c, m"""

DISCOUNT_SHARE_SQL = f"""
SELECT has_discount, count(*) AS n_listings,
       {_round_ratio('count(*) * 100', '(SELECT count(*) FROM listing_rows)', 1)} AS share_pct
FROM listing_rows GROUP BY has_discount"""

DISCOUNT_SHARE_BY_CATEGORY_SQL = f"""
SELECT category, has_discount, n AS n_listings, {_round_ratio('n * 100', 'total', 1)} AS share_pct FROM (
  SELECT category, has_discount, count(*) AS n, sum(count(*)) OVER (PARTITION BY category) AS total
  FROM listing_rows GROUP BY category, has_discount)"""

BRANDS_ABOVE_MARKET_DISCOUNT_SQL = f"""
WITH b AS (SELECT brand, {_DISCOUNTED_MEAN} AS avg_discount_pct FROM listing_rows WHERE {_BRANDED} GROUP BY brand),
     m AS (SELECT {_DISCOUNTED_MEAN} AS market_discount_pct FROM listing_rows)
SELECT brand, avg_discount_pct, market_discount_pct FROM b, m WHERE avg_discount_pct > market_discount_pct"""

_NEW = "coalesce(is_used, false) = false"
_GAP_SUMS = f"""sum({_cents('price')}) FILTER (WHERE {_NEW}) AS ns, count(price) FILTER (WHERE {_NEW}) AS nc,
  sum({_cents('price')}) FILTER (WHERE is_used) AS us, count(price) FILTER (WHERE is_used) AS uc"""
_GAP_FIGURES = f"""{_round_ratio('ns', 'nc * 100', 2)} AS avg_new_price, {_round_ratio('us', 'uc * 100', 2)} AS avg_used_price,
  {_round_ratio('ns * uc - us * nc', 'nc * uc * 100', 2)} AS price_gap,
  {_round_ratio('(ns * uc - us * nc) * 100', 'nc * us', 1)} AS gap_pct"""

CONDITION_PRICE_GAP_SQL = f"SELECT {_GAP_FIGURES} FROM (SELECT {_GAP_SUMS} FROM listing_rows)"

BRAND_CONDITION_GAP_SQL = f"""
SELECT brand, n_new, n_used, {_GAP_FIGURES} FROM (
  SELECT brand, count(*) FILTER (WHERE {_NEW}) AS n_new, count(*) FILTER (WHERE is_used) AS n_used, {_GAP_SUMS}
  FROM listing_rows WHERE {_BRANDED} GROUP BY brand)"""

_TIER = "CASE WHEN price IS NULL THEN NULL WHEN price < 200 THEN 'popular' WHEN price < 500 THEN 'mid' ELSE 'premium' END"

PRICE_TIER_SUMMARY_SQL = f"""
SELECT {_TIER} AS tier, count(*) AS n_listings, {_mean('price')} AS avg_price FROM listing_rows GROUP BY 1"""

PRICE_TIER_BY_CATEGORY_SQL = f"""
SELECT category, {_TIER} AS tier, count(*) AS n_listings, {_mean('price')} AS avg_price
FROM listing_rows GROUP BY 1, 2"""

DEDUP_LISTINGS_SQL = f"SELECT * FROM {_DEDUPED}"

ARRIVAL_PREVIEW_SQL = """
SELECT run_id, category_ord, page, pos, listing_id, title, brand, price, category
FROM listing_rows ORDER BY run_id, category_ord, page, pos LIMIT 5"""

LISTING_QUALITY_COUNTS_SQL = """
SELECT count(*) AS n_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM listing_rows)) AS n_exact_repeats,
  count(*) FILTER (WHERE listing_id IS NULL) AS n_null_id,
  (SELECT count(*) FROM (SELECT listing_id FROM listing_rows WHERE listing_id IS NOT NULL
                         GROUP BY listing_id HAVING count(*) > 1)) AS n_repeated_ids,
  count(*) FILTER (WHERE price IS NULL) AS n_null_price,
  count(*) FILTER (WHERE list_price = 0) AS n_zero_list_price,
  count(*) FILTER (WHERE price > list_price) AS n_price_rise,
  count(*) FILTER (WHERE has_discount IS NULL OR price IS NULL OR has_discount <> (price < list_price))
    AS n_flag_mismatch,
  count(*) FILTER (WHERE is_used IS NULL) AS n_null_is_used,
  count(*) FILTER (WHERE brand <> 'sem marca' AND lower(trim(brand, ' ')) = 'sem marca') AS n_unbranded_variants
FROM listing_rows"""

DUPLICATE_LISTING_REPORT_SQL = """
SELECT listing_id, count(*) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM listing_rows d WHERE d.listing_id = l.listing_id)) AS n_distinct_rows,
  count(DISTINCT run_id) AS n_runs, count(DISTINCT category) AS n_categories,
  min(price) AS min_price, max(price) AS max_price
FROM listing_rows l WHERE listing_id IS NOT NULL GROUP BY listing_id HAVING count(*) >= 2"""

BRAND_NAME_VARIANTS_SQL = """
SELECT lower(trim(brand, ' ')) AS brand_norm, list_sort(list(DISTINCT brand)) AS variants, count(*) AS n_rows
FROM listing_rows WHERE brand IS NOT NULL GROUP BY 1 HAVING count(DISTINCT brand) >= 2"""

CROSS_CATEGORY_LISTINGS_SQL = """
SELECT run_id, listing_id, list_sort(list(DISTINCT category)) AS categories,
       arg_min_null(category, (category_ord, page, pos)) AS kept_category, count(*) AS n_rows
FROM listing_rows WHERE listing_id IS NOT NULL GROUP BY run_id, listing_id HAVING count(DISTINCT category) >= 2"""

SELLER_SUMMARY_SQL = f"""
SELECT store_path, count(*) AS n_listings, count(DISTINCT listing_id) AS n_distinct_listings,
       {_mean('price')} AS avg_price, count(*) FILTER (WHERE has_discount) AS n_discounted,
       {_round_ratio('count(*) FILTER (WHERE is_used) * 100', 'count(*)', 1)} AS used_share_pct
FROM listing_rows GROUP BY store_path"""

SELLER_CONCENTRATION_BY_CATEGORY_SQL = f"""
WITH s AS (SELECT category, store_path, count(*) AS n FROM listing_rows GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY n DESC, store_path) AS rk FROM s)
SELECT category, sum(n) AS n_listings, count(store_path) AS n_stores,
       max(CASE WHEN rk = 1 THEN store_path END) AS top_store_path,
       max(CASE WHEN rk = 1 THEN n END) AS top_store_listings,
       {_round_ratio('max(CASE WHEN rk = 1 THEN n END) * 100', 'sum(n)', 2)} AS top_share_pct,
       {_round_ratio('sum(CASE WHEN rk <= 5 THEN n END) * 100', 'sum(n)', 2)} AS top5_share_pct
FROM r GROUP BY category"""

BRAND_SHARE_BY_SUBCATEGORY_SQL = f"""
WITH t AS (SELECT subcategory, count(*) AS total FROM listing_rows GROUP BY subcategory),
     b AS (SELECT subcategory, brand, count(*) AS n FROM listing_rows WHERE {_BRANDED} GROUP BY 1, 2)
SELECT b.subcategory, CAST(row_number() OVER (PARTITION BY b.subcategory ORDER BY n DESC, brand) AS INTEGER)
         AS brand_rank, brand, n AS n_listings, {_round_ratio('n * 100', 'total', 1)} AS share_pct
FROM b JOIN t ON b.subcategory IS NOT DISTINCT FROM t.subcategory QUALIFY brand_rank <= 5"""

PRICE_QUANTILES_BY_SUBCATEGORY_SQL = """
SELECT subcategory, count(price) AS n_priced,
  quantile_disc(price, 0.25) AS p25, quantile_disc(price, 0.5) AS p50, quantile_disc(price, 0.75) AS p75
FROM listing_rows GROUP BY subcategory"""

SUBCATEGORY_PRICE_TREND_MONTHLY_SQL = f"""
SELECT subcategory, CAST(date_trunc('month', timezone('UTC', r.started_at)) AS DATE) AS month,
       count(*) AS n_listings, {_mean('price')} AS avg_price, count(DISTINCT listing_id) AS n_distinct_listings
FROM listing_rows l JOIN collect_runs r USING (run_id) GROUP BY 1, 2"""

_SIGHTINGS = """(SELECT l.*, r.started_at FROM listing_rows l JOIN collect_runs r USING (run_id)
  WHERE l.listing_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY l.listing_id, l.run_id ORDER BY l.category_ord, l.page, l.pos) = 1)"""

LISTING_LIFETIMES_SQL = f"""
WITH s AS {_SIGHTINGS}, latest AS (SELECT arg_max(run_id, (started_at, run_id)) AS run_id FROM s)
SELECT listing_id, arg_min(run_id, (started_at, run_id)) AS first_run_id,
       arg_max(run_id, (started_at, run_id)) AS last_run_id,
       min(started_at) AS first_seen_at, max(started_at) AS last_seen_at, count(*) AS n_runs,
       arg_min_null(price, (started_at, run_id)) AS first_price, arg_max_null(price, (started_at, run_id)) AS last_price,
       arg_max(run_id, (started_at, run_id)) = (SELECT run_id FROM latest) AS still_listed
FROM s GROUP BY listing_id"""

LISTING_PRICE_CHANGES_SQL = f"""
SELECT listing_id, run_id, prev_run_id, prev_price, price,
       {_round_ratio(f"({_cents('price')} - {_cents('prev_price')}) * 100", _cents('prev_price'), 1)} AS change_pct
FROM (SELECT *, lag(run_id) OVER w AS prev_run_id, lag(price) OVER w AS prev_price FROM {_SIGHTINGS}
      WINDOW w AS (PARTITION BY listing_id ORDER BY started_at, run_id))
WHERE prev_run_id IS NOT NULL AND price IS NOT NULL AND prev_price IS NOT NULL AND price <> prev_price"""

NEW_LISTINGS_PER_RUN_SQL = f"""
WITH s AS {_SIGHTINGS},
     f AS (SELECT listing_id, arg_min(run_id, (started_at, run_id)) AS run_id FROM s GROUP BY listing_id)
SELECT run_id, any_value(started_at) AS started_at, count(*) AS n_listings,
       (SELECT count(*) FROM f WHERE f.run_id = s.run_id) AS n_new
FROM s GROUP BY run_id"""

DAILY_COLLECTION_VOLUME_SQL = """
SELECT CAST(timezone('UTC', r.started_at) AS DATE) AS day, count(*) AS n_runs,
       count(*) FILTER (WHERE finished_at IS NULL) AS n_unfinished,
       coalesce(sum(p.n), 0) AS n_pages_landed, coalesce(sum(l.n), 0) AS n_listing_rows
FROM collect_runs r
LEFT JOIN (SELECT run_id, count(DISTINCT fetch_id) AS n FROM search_pages GROUP BY run_id) p USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS n FROM listing_rows GROUP BY run_id) l USING (run_id)
GROUP BY 1"""

LATE_LANDINGS_SQL = """
SELECT DISTINCT p.fetch_id, p.run_id, p.category, p.page, r.started_at, p.fetched_at,
       (epoch_us(p.fetched_at) - epoch_us(r.started_at)) / 3600000000.0 AS delay_hours
FROM search_pages p JOIN collect_runs r USING (run_id)
WHERE epoch_us(p.fetched_at) - epoch_us(r.started_at) > 24 * 3600000000"""


PRICE_DROP_ALERTS_SQL = f"""
SELECT listing_id, run_id, started_at, prev_run_id, prev_price, price,
       {_round_ratio(f"({_cents('prev_price')} - {_cents('price')}) * 100", _cents('prev_price'), 1)} AS drop_pct,
       title, brand, subcategory, store_path
FROM (SELECT *, lag(run_id) OVER w AS prev_run_id, lag(price) OVER w AS prev_price FROM {_SIGHTINGS}
      WINDOW w AS (PARTITION BY listing_id ORDER BY started_at, run_id))
WHERE prev_run_id IS NOT NULL AND prev_price > 0 AND price IS NOT NULL
  AND (prev_price - price) * 100 >= prev_price * 20"""

# Store activity stated with joins between consecutive runs instead of windows.
STORE_ACTIVITY_BY_RUN_SQL = f"""
WITH s AS {_SIGHTINGS},
q AS (SELECT run_id, started_at, row_number() OVER (ORDER BY started_at, run_id) AS seq FROM collect_runs
      WHERE run_id IN (SELECT run_id FROM listing_rows WHERE listing_id IS NOT NULL)),
ss AS (SELECT s.listing_id, s.store_path, s.price, q.seq FROM s JOIN q USING (run_id)),
cur AS (SELECT c.store_path, c.seq, count(*) AS n_listings,
               count(*) FILTER (WHERE p.listing_id IS NULL) AS n_added,
               count(*) FILTER (WHERE p.listing_id IS NOT NULL AND c.price IS DISTINCT FROM p.price) AS n_repriced
        FROM ss c LEFT JOIN ss p ON p.listing_id = c.listing_id AND p.seq = c.seq - 1
                                 AND p.store_path IS NOT DISTINCT FROM c.store_path
        GROUP BY c.store_path, c.seq),
gone AS (SELECT p.store_path, p.seq + 1 AS seq, count(*) AS n_removed
         FROM ss p LEFT JOIN ss c ON c.listing_id = p.listing_id AND c.seq = p.seq + 1
                                  AND c.store_path IS NOT DISTINCT FROM p.store_path
         WHERE c.listing_id IS NULL GROUP BY p.store_path, p.seq + 1)
SELECT coalesce(cur.store_path, gone.store_path) AS store_path, q.run_id, q.started_at,
       coalesce(n_listings, 0) AS n_listings, coalesce(n_added, 0) AS n_added,
       coalesce(n_removed, 0) AS n_removed, coalesce(n_repriced, 0) AS n_repriced
FROM cur FULL JOIN gone ON cur.seq = gone.seq AND cur.store_path IS NOT DISTINCT FROM gone.store_path
JOIN q ON q.seq = coalesce(cur.seq, gone.seq)"""

SUBCATEGORY_PRICE_DISPERSION_SQL = f"""
SELECT subcategory, n_priced, avg_price, round(sd, 2) AS stddev_price,
       CASE WHEN m <> 0 THEN round(sd / m * 100, 1) END AS cv_pct, p25, p50, p75, p75 - p25 AS iqr,
       {_round_ratio(f"{_cents('p75 - p25')} * 100", _cents('p50'), 1)} AS iqr_pct
FROM (SELECT subcategory, count(price) AS n_priced, {_mean('price')} AS avg_price,
             stddev_samp(CAST(price AS DOUBLE)) AS sd, avg(CAST(price AS DOUBLE)) AS m,
             quantile_disc(price, 0.25) AS p25, quantile_disc(price, 0.5) AS p50, quantile_disc(price, 0.75) AS p75
      FROM listing_rows GROUP BY subcategory)"""

_LATEST = f"""(SELECT * FROM {_SIGHTINGS} QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY started_at DESC, run_id DESC) = 1)"""

SELLER_PRICING_ADVICE_SQL = f"""
WITH l AS MATERIALIZED (SELECT *, {_cents('price')} AS p FROM {_LATEST} WHERE price IS NOT NULL),
     c AS (SELECT a.listing_id, a.store_path, a.price, a.p, count(b.listing_id) AS n_comparables, count(*) FILTER (WHERE b.p < a.p) AS n_cheaper,
                  list_sort(list(b.p) FILTER (WHERE b.p IS NOT NULL)) AS others
           FROM l a LEFT JOIN l b ON a.subcategory IS NOT DISTINCT FROM b.subcategory AND a.brand IS NOT DISTINCT FROM b.brand
                AND a.is_used IS NOT DISTINCT FROM b.is_used AND a.store_path IS DISTINCT FROM b.store_path GROUP BY ALL),
     m AS (SELECT *, others[(n_comparables + 1) // 2] + others[n_comparables // 2 + 1] AS twice FROM c)
SELECT listing_id, store_path, price, n_comparables, n_cheaper, {_round_ratio('twice', '200', 2)} AS market_median,
       {_round_ratio('(2 * p - twice) * 100', 'twice', 1)} AS gap_pct
FROM m"""

ITEM_PRICE_COMPARISON_SQL = f"""
WITH o AS (SELECT *, lower(trim(brand, ' ')) AS b, list_sort(list_distinct(regexp_extract_all(lower(title), '[\\p{{L}}\\p{{Nd}}]+'))) AS words
           FROM {_LATEST} WHERE price > 0),
     i AS (SELECT b, words, is_used, count(*) AS n_offers, count(DISTINCT store_path) AS n_stores,
                  arg_min((listing_id, store_path, price), (price, listing_id)) AS best, list((store_path, price)) AS every
           FROM o WHERE len(words) > 0 AND b NOT IN ('', 'sem marca') GROUP BY ALL HAVING count(DISTINCT store_path) > 1)
SELECT b AS brand, words, is_used, n_offers, n_stores, best[1] AS best_listing_id, best[2] AS best_store_path, best[3] AS best_price,
       list_min([x[2] for x in every if x[1] <> best[2]]) AS next_price
FROM i"""

TIME_ON_MARKET_SQL = f"""
WITH s AS {_SIGHTINGS}, latest AS (SELECT arg_max(run_id, (started_at, run_id)) AS run_id FROM s),
     d AS (SELECT arg_min(category, (started_at, run_id)) AS category, arg_min_null(has_discount, (started_at, run_id)) AS has_discount,
                  CAST((epoch_us(max(started_at)) - epoch_us(min(started_at))) // 86400000000 AS INT) AS day,
                  arg_max(run_id, (started_at, run_id)) <> (SELECT run_id FROM latest) AS gone
           FROM s GROUP BY listing_id),
     e AS (SELECT category, has_discount, day, count(*) FILTER (WHERE gone) AS n_left,
                  (SELECT count(*) FROM d x WHERE x.category = d.category AND x.has_discount IS NOT DISTINCT FROM d.has_discount AND x.day >= d.day) AS n_at_risk
           FROM d GROUP BY ALL)
SELECT *, product(1 - n_left / n_at_risk) OVER (PARTITION BY category, has_discount ORDER BY day) AS survival FROM e WHERE n_left > 0"""

# Earlier prices by a join of every sighting with all earlier ones.
VERIFIED_DISCOUNTS_SQL = f"""
WITH s AS MATERIALIZED {_SIGHTINGS},
     d AS (SELECT a.listing_id, a.run_id, a.list_price, a.price, a.discount_pct, count(b.price) AS n_earlier, min(b.price) AS lowest_before,
                  bool_or(b.price >= a.list_price) AS was_full_price
           FROM s a LEFT JOIN s b ON a.listing_id = b.listing_id AND (b.started_at, b.run_id) < (a.started_at, a.run_id)
           WHERE a.has_discount AND a.price IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN lowest_before > 0 THEN {_round_ratio(f"({_cents('lowest_before')} - {_cents('price')}) * 100", _cents('lowest_before'), 1)} END AS real_discount_pct
FROM d"""

# The share of won comparisons by a join of all pairs of deals.
DEAL_SCORE_BACKTEST_SQL = f"""
WITH s AS MATERIALIZED {_SIGHTINGS}, latest AS (SELECT arg_max(run_id, (started_at, run_id)) AS run_id FROM s),
     ends AS (SELECT listing_id, max((started_at, run_id)) AS last FROM s GROUP BY 1),
     d AS MATERIALIZED (SELECT category, run_id, {_SCORE} AS score, (started_at, run_id) = last AS gone FROM s JOIN ends USING (listing_id)
           WHERE has_discount AND discount_pct IS NOT NULL AND run_id <> (SELECT run_id FROM latest)),
     p AS (SELECT a.category, avg(CASE WHEN a.score > b.score THEN 1 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS score_auc
           FROM d a JOIN d b ON a.category = b.category AND a.run_id = b.run_id AND a.gone AND NOT b.gone GROUP BY 1)
SELECT d.category, count(*) FILTER (WHERE gone) AS n_left, count(*) FILTER (WHERE NOT gone) AS n_stayed, any_value(score_auc) AS score_auc
FROM d LEFT JOIN p ON d.category = p.category GROUP BY 1"""

DASHBOARD_FILTER_CUBE_SQL = f"""
SELECT concat_ws(',', CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(brand) = 0 THEN 'brand' END,
                 CASE WHEN grouping(is_used) = 0 THEN 'is_used' END, CASE WHEN grouping(has_discount) = 0 THEN 'has_discount' END) AS filters,
       category, brand, is_used, has_discount, count(*) AS n_listings, count(DISTINCT store_path) AS n_stores, {_mean('price')} AS avg_price,
       {_round_ratio("quantile_disc(c, 0.5) - quantile_disc(-c, 0.5)", "200", 2)} AS median_price,
       {_DISCOUNTED_MEAN} AS avg_discount_pct
FROM (SELECT *, CAST(price * 100 AS BIGINT) AS c FROM {_DEDUPED}) GROUP BY CUBE (category, brand, is_used, has_discount)"""

CLEAN_LISTING_TABLE_SQL = f"""
WITH r AS (SELECT * REPLACE (CASE WHEN coalesce(lower(trim(brand, ' ')), '') IN ('', 'sem marca') THEN 'sem marca' ELSE trim(brand, ' ') END AS brand)
           FROM (SELECT DISTINCT * FROM listing_rows) WHERE price > 0),
     b AS (SELECT lower(brand) AS k, brand AS spelling FROM r GROUP BY lower(brand), brand
           QUALIFY row_number() OVER (PARTITION BY lower(brand) ORDER BY count(*) DESC, brand) = 1)
SELECT listing_id, coalesce(trim(title, ' '), '') AS title, spelling AS brand, list_price, price,
       CASE WHEN list_price > 0 THEN {_round_ratio(f"({_cents('list_price')} - {_cents('price')}) * 100", _cents('list_price'), 1)} ELSE 0 END AS discount_pct,
       price < list_price AS has_discount, coalesce(trim(size, ' '), '') AS size, free_shipping, coalesce(is_used, true) AS is_used, seller, store_path,
       coalesce(lower(trim(subcategory, ' ')), '') AS subcategory, category, tag, run_id, category_ord, page, pos
FROM r JOIN b ON lower(r.brand) = b.k"""
