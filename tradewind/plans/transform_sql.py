"""Reference SQL (DuckDB dialect) for the transform queries.

Each constant states in plain SQL what one query returns, over views named
after the warehouse tables. Tests run them in DuckDB and compare. Doubles are
rounded to decimals through their shortest text form, which is how Spark casts
a double to a decimal (1.005 gives 1.01).
"""

_STAGED = """
stg as (
  select fact_id, symbol as stock_symbol,
    cast(cast(price as varchar) as decimal(12,2)) as last_price,
    cast(cast(open_price as varchar) as decimal(12,2)) as open_price,
    cast(cast(high as varchar) as decimal(12,2)) as day_high,
    cast(cast(low as varchar) as decimal(12,2)) as day_low,
    cast(cast(prev_close as varchar) as decimal(12,2)) as prev_close,
    volume as trade_volume, turnover as trade_turnover, trade_count,
    cast(cast(change_percentage as varchar) as decimal(12,4)) as daily_change_pct,
    cast(extracted_at as date) as trade_date, extracted_at
  from fact_stock_prices where price > 0
),
sec as (
  select sector_id, index_name as sector_name, index_code, index_value, sector_turnover,
    sector_volume, change_percentage as sector_daily_return_pct,
    cast(extracted_at as date) as trade_date, extracted_at as sector_extracted_at
  from fact_sector_indices
)"""

_BASE = _STAGED + """,
priced as (
  select p.*, d.sector, d.market_cap_total, d.beta_value
  from stg p left join dim_stocks d on p.stock_symbol = d.symbol
),
base as (
  select p.*, s.sector_id, s.sector_daily_return_pct, s.sector_turnover as total_sector_turnover,
    s.sector_extracted_at
  from priced p left join sec s on p.sector = s.sector_name and p.trade_date = s.trade_date
)"""

_METRICS = _BASE + """,
win as (
  select *,
    lag(last_price) over w as prev_close_val,
    sum(last_price) over (w rows between 4 preceding and current row) as s5,
    count(last_price) over (w rows between 4 preceding and current row) as n5,
    sum(last_price) over (w rows between 19 preceding and current row) as s20,
    count(last_price) over (w rows between 19 preceding and current row) as n20,
    sum(last_price) over (w rows between 49 preceding and current row) as s50,
    count(last_price) over (w rows between 49 preceding and current row) as n50,
    count(daily_change_pct) over (w rows between 19 preceding and current row) as cn,
    sum(cast(daily_change_pct * 10000 as hugeint)) over (w rows between 19 preceding and current row) as cs,
    sum(cast(daily_change_pct * 10000 as hugeint) * cast(daily_change_pct * 10000 as hugeint))
      over (w rows between 19 preceding and current row) as css,
    sum(trade_volume) over (w rows between 19 preceding and current row) as vs,
    count(trade_volume) over (w rows between 19 preceding and current row) as vn
  from base
  window w as (partition by stock_symbol order by trade_date, extracted_at, fact_id,
               sector_extracted_at nulls first, sector_id nulls first)
),
m1 as (
  select *,
    cast(s5 as double) / nullif(cast(n5 as double), 0) as sma_5,
    cast(s20 as double) / nullif(cast(n20 as double), 0) as sma_20,
    cast(s50 as double) / nullif(cast(n50 as double), 0) as sma_50,
    cast(day_high - day_low as double) / nullif(cast(day_low as double), 0) as intraday_volatility,
    case when cn >= 2 then sqrt(cast(cn * css - cs * cs as double) / cast(cn * (cn - 1) as double)) / 10000.0
      end as rolling_volatility_20d,
    case when day_high - day_low = 0 then 0.0
      else cast(last_price - day_low as double) / nullif(cast(day_high - day_low as double), 0)
      end as price_range_proximity,
    cast(vs as double) / nullif(cast(vn as double), 0) as avg_vol_20d,
    trade_turnover / nullif(cast(trade_count as double), 0) as avg_value_per_trade,
    cast(daily_change_pct as double) - sector_daily_return_pct as alpha_vs_sector,
    cast(open_price - prev_close_val as double) / nullif(cast(prev_close_val as double), 0) as opening_gap_pct,
    cast(greatest(day_high - day_low, abs(day_high - prev_close_val), abs(day_low - prev_close_val))
      as decimal(13,2)) as true_range,
    trade_turnover / nullif(total_sector_turnover, 0) as sector_turnover_share,
    trade_turnover / nullif(market_cap_total, 0) as turnover_to_mcap_ratio,
    case when last_price * n20 > s20 then 1 when last_price * n20 < s20 then -1
      when last_price * n20 = s20 then 0 end as close_vs_sma_20,
    coalesce(vs > 0 and cast(trade_volume as hugeint) * vn * 5 > cast(vs as hugeint) * 6, false) as volume_surges
  from win
),
metrics as (
  select *, cast(trade_volume as double) / nullif(avg_vol_20d, 0) as volume_surge_ratio from m1
),
signals as (
  select stock_symbol, trade_date, sector, last_price, daily_change_pct, opening_gap_pct,
    alpha_vs_sector, sma_5, sma_20, sma_50,
    (sma_5 - sma_20) / nullif(sma_20, 0) as trend_momentum_ratio,
    true_range, rolling_volatility_20d, price_range_proximity, trade_volume, volume_surge_ratio,
    sector_turnover_share, avg_value_per_trade,
    case
      when close_vs_sma_20 = 1 and volume_surges and alpha_vs_sector > 0 then 'STRONG_BUY'
      when close_vs_sma_20 = -1 and volume_surges and alpha_vs_sector < 0 then 'STRONG_SELL'
      when close_vs_sma_20 = 1 then 'BULLISH_HOLD'
      when close_vs_sma_20 = -1 then 'BEARISH_HOLD'
      else 'NEUTRAL'
    end as algorithmic_signal,
    case
      when market_cap_total > 50000000000 then 'MEGA_CAP'
      when market_cap_total > 10000000000 then 'LARGE_CAP'
      when market_cap_total > 2000000000 then 'MID_CAP'
      else 'SMALL_CAP'
    end as market_cap_segment,
    fact_id, sector_id
  from metrics
)"""

_SIGNAL_COLUMNS = """stock_symbol, trade_date, sector, last_price, daily_change_pct, opening_gap_pct,
  alpha_vs_sector, sma_5, sma_20, sma_50, trend_momentum_ratio, true_range, rolling_volatility_20d,
  price_range_proximity, trade_volume, volume_surge_ratio, sector_turnover_share, avg_value_per_trade,
  algorithmic_signal, market_cap_segment"""

STAGED_PRICES_SQL = "with " + _STAGED + """
select fact_id, stock_symbol, last_price, open_price, day_high, day_low, prev_close, trade_volume,
  trade_turnover, trade_count, daily_change_pct, trade_date from stg"""

STAGED_SECTORS_SQL = "with " + _STAGED + """
select sector_id, sector_name, index_code, index_value, sector_turnover, sector_volume,
  sector_daily_return_pct, trade_date from sec"""

LISTING_CONTEXT_SQL = "with " + _BASE + """
select fact_id, stock_symbol, trade_date, sector, market_cap_total, beta_value from priced"""

SECTOR_DAY_BASE_ROWS_SQL = "with " + _BASE + """
select fact_id, sector_id, stock_symbol, trade_date, sector, sector_daily_return_pct,
  total_sector_turnover from base"""

LATEST_SNAPSHOT_PER_DAY_SQL = "with " + _STAGED + """
select fact_id, stock_symbol, trade_date, extracted_at from (
  select *, row_number() over (partition by stock_symbol, trade_date
                               order by extracted_at desc, fact_id desc) as rn
  from stg) where rn = 1"""

INTRADAY_VOLATILITY_SQL = "with " + _STAGED + """
select fact_id, stock_symbol, trade_date,
  cast(day_high - day_low as double) / nullif(cast(day_low as double), 0) as intraday_volatility
from stg"""

PRICE_RANGE_PROXIMITY_SQL = "with " + _STAGED + """
select fact_id, stock_symbol, trade_date,
  case when day_high - day_low = 0 then 0.0
    else cast(last_price - day_low as double) / nullif(cast(day_high - day_low as double), 0)
  end as price_range_proximity
from stg"""

AVG_VALUE_PER_TRADE_SQL = "with " + _STAGED + """
select fact_id, stock_symbol, trade_date,
  trade_turnover / nullif(cast(trade_count as double), 0) as avg_value_per_trade
from stg"""

TURNOVER_TO_MCAP_SQL = "with " + _BASE + """
select fact_id, stock_symbol, trade_date,
  trade_turnover / nullif(market_cap_total, 0) as turnover_to_mcap_ratio
from priced"""

MARKET_CAP_SEGMENT_SQL = """
select symbol, market_cap_total,
  case
    when market_cap_total > 50000000000 then 'MEGA_CAP'
    when market_cap_total > 10000000000 then 'LARGE_CAP'
    when market_cap_total > 2000000000 then 'MID_CAP'
    else 'SMALL_CAP'
  end as market_cap_segment
from dim_stocks"""


def _per_base_row(cols: str, source: str = "metrics") -> str:
    return "with " + _METRICS + f"\nselect fact_id, sector_id, stock_symbol, trade_date, {cols} from {source}"


MOVING_AVERAGES_SQL = _per_base_row("sma_5, sma_20, sma_50")
PREVIOUS_CLOSE_SQL = _per_base_row("prev_close_val")
ROLLING_VOLATILITY_SQL = _per_base_row("rolling_volatility_20d")
AVERAGE_VOLUME_SQL = _per_base_row("avg_vol_20d")
ALPHA_VS_SECTOR_SQL = _per_base_row("alpha_vs_sector")
OPENING_GAP_SQL = _per_base_row("opening_gap_pct")
TRUE_RANGE_SQL = _per_base_row("true_range")
SECTOR_TURNOVER_SHARE_SQL = _per_base_row("sector_turnover_share")
VOLUME_SURGE_RATIO_SQL = _per_base_row("volume_surge_ratio")
TREND_MOMENTUM_RATIO_SQL = _per_base_row("trend_momentum_ratio", "signals")
ALGORITHMIC_SIGNAL_SQL = _per_base_row("algorithmic_signal", "signals")

STOCK_METRICS_SQL = "with " + _METRICS + """
select fact_id, sector_id, stock_symbol, last_price, open_price, day_high, day_low, prev_close,
  trade_volume, trade_turnover, trade_count, daily_change_pct, trade_date, sector, market_cap_total,
  beta_value, sector_daily_return_pct, total_sector_turnover, prev_close_val, sma_5, sma_20, sma_50,
  intraday_volatility, rolling_volatility_20d, price_range_proximity, avg_vol_20d, avg_value_per_trade,
  alpha_vs_sector, opening_gap_pct, true_range, sector_turnover_share, volume_surge_ratio,
  turnover_to_mcap_ratio
from metrics"""

INVESTMENT_SIGNALS_SQL = "with " + _METRICS + f"\nselect {_SIGNAL_COLUMNS} from signals"

ORDERED_SIGNALS_SQL = INVESTMENT_SIGNALS_SQL + "\norder by trade_date desc, stock_symbol asc nulls last"

LATEST_DAY_SIGNALS_SQL = "with " + _METRICS + f"""
select {_SIGNAL_COLUMNS} from signals where trade_date = (select max(trade_date) from signals)"""

SIGNALS_AFTER_DATE_SQL = "with " + _METRICS + f"""
select {_SIGNAL_COLUMNS} from signals where trade_date > date '2026-04-07'"""

NEXT_DAY_TARGET_SQL = "with " + _METRICS + """
select fact_id, sector_id, stock_symbol, trade_date, daily_change_pct,
  lead(daily_change_pct) over (partition by stock_symbol order by trade_date, extracted_at, fact_id,
                               sector_extracted_at nulls first, sector_id nulls first) as target
from metrics"""
