"""Reference SQL (DuckDB dialect) for the forecast's labels, features and splits."""

from tradewind.plans.transform_sql import _METRICS

_LABELLED = _METRICS + """,
labelled as (
  select *,
    lead(daily_change_pct) over s as target,
    lead(trade_date) over s as target_date
  from signals_keyed
  window s as (partition by stock_symbol order by trade_date, extracted_at, fact_id,
               sector_extracted_at nulls first, sector_id nulls first)
),
assembled as (
  select * from labelled
  where sma_5 is not null and sma_20 is not null and volume_surge_ratio is not null
    and rolling_volatility_20d is not null and not isnan(sma_5) and not isnan(sma_20)
    and not isnan(volume_surge_ratio) and not isnan(rolling_volatility_20d)
),
split_rows as (
  select *, case when trade_date >= date '2026-04-07' then 'test'
                 when target is not null then 'train' end as split,
    case when trade_date >= date '2026-04-07' then 'test'
         when target is not null and target_date < date '2026-04-07' then 'train' end as embargo_split
  from assembled
)"""

_KEYED = _LABELLED.replace(
    "from signals_keyed",
    "from (select m.*, (m.sma_5 - m.sma_20) / nullif(m.sma_20, 0) as trend_momentum_ratio from metrics m)")

ASSEMBLED_FEATURES_SQL = "with " + _KEYED + """
select fact_id, sector_id, stock_symbol, trade_date, target,
  [sma_5, sma_20, volume_surge_ratio, rolling_volatility_20d] as raw_features
from assembled"""

DATE_SPLIT_SQL = "with " + _KEYED + """
select fact_id, sector_id, stock_symbol, trade_date, target, split from split_rows where split is not null"""

EMBARGOED_SPLIT_SQL = "with " + _KEYED + """
select fact_id, sector_id, stock_symbol, trade_date, target, embargo_split as split
from split_rows where embargo_split is not null"""

MEAN_PREDICTOR_RMSE_SQL = "with " + _KEYED + """,
train as (
  select count(*) as train_rows, cast(sum(target) as double) / nullif(count(*), 0) as mean_target
  from split_rows where split = 'train'
)
select cast(t.train_rows as bigint) as train_rows, t.mean_target,
  cast(count(s.target) as bigint) as scored_rows,
  sqrt(avg((cast(s.target as double) - t.mean_target) * (cast(s.target as double) - t.mean_target))) as rmse
from train t left join split_rows s on s.split = 'test' and s.target is not null
group by t.train_rows, t.mean_target"""
