-- Each hour's twenty words that gained most in share of all words since the hour before.
with tokens as (
  select date_trunc('hour', timestamp at time zone 'UTC') as hour_start, w as word
  from (
    select timestamp, unnest(string_split(trim(regexp_replace(content, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), ' ')) as w
    from chat_messages where timestamp is not null
  )
  where w <> '' and lower(replace(w, 'İ', 'i' || chr(775))) not in ({stop_words})
), counts as (
  select hour_start, word, count(*) as n from tokens group by all
), totals as (
  select hour_start, sum(n) as total from counts group by all
), gains as (
  select c.hour_start, c.word, c.n as count, c.n / t.total as share, coalesce(b.n, 0) / p.total as before,
         c.n::hugeint * p.total::hugeint - coalesce(b.n, 0)::hugeint * t.total::hugeint as exact
  from counts c
  join totals t on t.hour_start = c.hour_start
  join totals p on p.hour_start = c.hour_start - interval 1 hour
  left join counts b on b.hour_start = p.hour_start and b.word = c.word
)
select hour_start, word, count, share, share - before as gain
from gains
where exact > 0
qualify row_number() over (partition by hour_start order by exact desc, word) <= 20
