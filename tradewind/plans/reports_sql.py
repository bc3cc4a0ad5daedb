"""Reference SQL (DuckDB dialect) for index betas, macro signals, feature drift and the price repair."""

from tradewind.plans.learn_sql import _KEYED
from tradewind.plans.transform_sql import _METRICS, _STAGED

# Covariance of daily changes over the variance of the index's, one row a listing or index and date.
INDEX_BETAS_SQL = "with " + _STAGED + """,
own as (
  select stock_symbol, trade_date, cast(daily_change_pct as double) as x from stg where stock_symbol is not null
  qualify row_number() over (partition by stock_symbol, trade_date order by extracted_at desc, fact_id desc) = 1),
idx as (
  select sector_name, trade_date, sector_daily_return_pct as y from sec
  qualify row_number() over (partition by sector_name, trade_date order by sector_extracted_at desc, sector_id desc) = 1)
select stock_symbol, sector_name, count(*) as common_dates,
  case when min(y) < max(y) then case when min(x) < max(x) then covar_pop(x, y) / var_pop(y) else 0 end end as beta,
  case when min(y) < max(y) and min(x) < max(x) then corr(x, y) end as correlation
from own join idx using (trade_date) where isfinite(x) and isfinite(y)
group by all having count(*) >= 2"""

# The latest rates observed before each trade date, and the strong signals that they leave standing.
MACRO_FILTERED_SIGNALS_SQL = "with " + _METRICS + """,
seen as (
  select index_name, cast(extracted_at as date) as d, index_value as v from fact_sector_indices
  where isfinite(index_value)
  qualify row_number() over (partition by index_name, d order by extracted_at desc, sector_id desc) = 1),
rates as (
  select index_name, d, v from seen where index_name = 'Broad Market Index'
  union all
  select index_name, d, v from seen where index_name = 'Top Thirty Index'
  qualify row_number() over (partition by date_trunc('month', d) order by d) = 1),
moves as (select *, coalesce(sign(v - lag(v) over (partition by index_name order by d)), 0) as move from rates),
dates as (select distinct trade_date from signals),
known as (
  select trade_date,
    arg_max(v, d) filter (index_name = 'Broad Market Index') as exchange_rate,
    arg_max(v, d) filter (index_name = 'Top Thirty Index') as interest_rate,
    arg_max(move, d) filter (index_name = 'Broad Market Index') as exchange_move,
    arg_max(move, d) filter (index_name = 'Top Thirty Index') as interest_move
  from dates join moves on d < trade_date group by trade_date)
select stock_symbol, trade_date, algorithmic_signal, exchange_rate, interest_rate,
  case when algorithmic_signal = 'STRONG_BUY' and (exchange_move > 0 or interest_move > 0) then 'BULLISH_HOLD'
       when algorithmic_signal = 'STRONG_SELL' and (exchange_move < 0 or interest_move < 0) then 'BEARISH_HOLD'
       else algorithmic_signal end as macro_signal
from signals left join known using (trade_date)"""

# Every day's values and the train values in one order, with the share of either side up to each value.
FEATURE_DRIFT_SQL = "with " + _KEYED + """,
kept as (
  select case when split = 'test' then trade_date end as day, unnest([
    {'feature': 'sma_5', 'x': sma_5}, {'feature': 'sma_20', 'x': sma_20},
    {'feature': 'volume_surge_ratio', 'x': volume_surge_ratio},
    {'feature': 'rolling_volatility_20d', 'x': rolling_volatility_20d}], recursive := true)
  from split_rows where split is not null),
given as (select day, feature, cast(cast(x as varchar) as decimal(28,6)) as x from kept),
days as (select distinct day from given where day is not null),
both_sides as (
  select days.day as trade_date, feature, x, g.day is null as trained from days join given g on g.day is null or g.day = days.day),
shares as (
  select trade_date, feature, count(*) filter (trained) over everything as train_rows,
    count(*) filter (not trained) over everything as day_rows,
    count(*) filter (trained) over up_to as t, count(*) filter (not trained) over up_to as n
  from both_sides
  window everything as (partition by trade_date, feature),
    up_to as (partition by trade_date, feature order by x range between unbounded preceding and current row))
select trade_date, feature, train_rows, day_rows, max(abs(t / train_rows - n / day_rows)) as distance
from shares where train_rows > 0 group by all"""

# What becomes of each stored price row when one row a listing and session is kept.
PRICE_FATES_SQL = r"""
with plain as (
  select *, lower(regexp_replace(symbol, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) as k from fact_stock_prices),
listings as (select symbol as listing, lower(regexp_replace(symbol, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) as k from dim_stocks),
fits as (
  select p.fact_id, coalesce(max(listing) filter (listing = p.symbol), min(listing)) as listing
  from plain p join listings using (k) group by p.fact_id),
judged as (
  select p.fact_id, coalesce(listing, p.symbol) as symbol, cast(extracted_at as date) as trade_date, extracted_at,
    case when listing is null then 'unknown_symbol'
         when not coalesce(isfinite(price) and price > 0, false) then 'invalid_price'
         when isodow(extracted_at) >= 6 then 'no_session' end as reason
  from plain p left join fits using (fact_id))
select fact_id, symbol, trade_date, coalesce(reason, case when row_number() over (
    partition by symbol, trade_date, reason is null order by extracted_at desc, fact_id desc) = 1
  then 'kept' else 'superseded' end) as fate
from judged"""
