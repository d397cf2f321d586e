with lines as (
  select case when regexp_full_match(publicatiedatum, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
              then year(try_strptime(publicatiedatum, '%d-%m-%Y'))::int end as year,
         case type_opdracht when 'Leveringen' then 'goods' when 'Werken' then 'works' when 'Diensten' then 'services' end as category,
         procedure, soort_aanbestedende_dienst as buyer_type, id_publicatie,
         coalesce(platform_kenmerk, aanbesteding_id) as process, coalesce(kvknummer, officiele_benaming) as supplier,
         perceel_id, waarde_bedrag, waarde_valuta
  from notices
), cells as (
  select concat_ws(',', case when grouping(year) = 0 then 'year' end, case when grouping(category) = 0 then 'category' end,
                   case when grouping(procedure) = 0 then 'procedure' end, case when grouping(buyer_type) = 0 then 'buyer_type' end) as level,
         year, category, procedure, buyer_type, count(distinct id_publicatie) as notice_count, count(distinct process) as process_count,
         count(distinct supplier) as supplier_count,
         list(distinct {'notice': id_publicatie, 'lot': perceel_id, 'supplier': supplier, 'amount': waarde_bedrag, 'currency': waarde_valuta})
           filter (where supplier is not null) as awards
  from lines group by cube (year, category, procedure, buyer_type)
)
select level, year, category, procedure, buyer_type, notice_count, process_count, supplier_count, coalesce(len(awards), 0) as award_count,
       list_aggregate(list_transform(list_filter(awards, lambda a: a.currency = 'EUR' and regexp_full_match(a.amount, '[+-]?[0-9]+(\.[0-9]+)?')),
                                     lambda a: a.amount::double), 'median') as median_amount
from cells
