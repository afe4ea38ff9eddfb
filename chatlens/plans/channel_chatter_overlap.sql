-- Channel pairs sharing at least 20 distinct authors, with Jaccard similarity.
with e as (
  select distinct channel, author from chat_messages where channel is not null and author is not null
), s as (
  select channel, count(*) as size from e group by channel
), p as (
  select a.channel as channel_a, b.channel as channel_b, count(*) as shared
  from e a join e b on a.author = b.author and a.channel < b.channel
  group by a.channel, b.channel
)
select p.channel_a, p.channel_b, p.shared, p.shared / (sa.size + sb.size - p.shared) as jaccard
from p join s sa on sa.channel = p.channel_a join s sb on sb.channel = p.channel_b
where p.shared >= 20
