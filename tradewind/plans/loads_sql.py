"""Reference SQL of the load queries, in DuckDB's dialect, over the same tables."""

from __future__ import annotations

# Sectors spelled like the sector index that they fit; unknown ones are taken from the catalog.
ASSIGNED_SECTORS_SQL = r"""
with names as (
  select distinct index_name, lower(regexp_replace(index_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) as plain
  from fact_sector_indices where index_name is not null),
sectors as (select sector from dim_stocks union select sector from listing_catalog),
keyed as (
  select sector, lower(regexp_replace(sector, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) as plain from sectors),
fits as (
  select k.sector, coalesce(max(n.index_name) filter (n.index_name = k.sector), min(n.index_name)) as fit
  from keyed k join names n using (plain) group by k.sector),
offered as (
  select c.symbol, min(f.fit) as fit from listing_catalog c join fits f on f.sector = c.sector group by c.symbol)
select d.symbol, d.name,
  case when own.fit is not null then own.fit
       when o.fit is not null and coalesce(k.plain, '') in ('', 'unknown') then o.fit
       else d.sector end as sector,
  d.isin, d.beta_value, d.market_cap_total, d.issued_quantity, d.last_updated
from dim_stocks d
left join fits own on own.sector = d.sector
left join keyed k on k.sector = d.sector
left join offered o on o.symbol = d.symbol
"""
