-- Topic records decoded: a payload that is one JSON object gives its four fields
-- (string fields given as other JSON values keep their JSON text); a time is
-- 'yyyy-MM-dd HH:mm:ss' in UTC, ISO-8601 with an offset, or epoch seconds as a
-- JSON integer, and anything else is null.  Other payloads give four nulls.
decoded_wire as (
  select "partition", "offset", received_at at time zone 'UTC' as received_at, value,
         case when json_type(o, '$.timestamp') in ('BIGINT', 'UBIGINT')
                then to_timestamp(cast(o ->> '$.timestamp' as bigint)) at time zone 'UTC'
              when json_type(o, '$.timestamp') = 'VARCHAR'
                   and regexp_full_match(o ->> '$.timestamp', '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                then try_strptime(o ->> '$.timestamp', '%Y-%m-%d %H:%M:%S')
              when json_type(o, '$.timestamp') = 'VARCHAR'
                   and regexp_full_match(o ->> '$.timestamp', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2}|Z)')
                then try_cast(o ->> '$.timestamp' as timestamptz) at time zone 'UTC'
         end as "timestamp",
         o ->> '$.channel' as channel,
         o ->> '$.author' as author,
         o ->> '$.content' as content
  from (
    select *, case when s is not null and json_valid(s) and json_type(s) = 'OBJECT' then s end as o
    from (select *, try(decode(value)) as s from chat_wire)
  )
)
