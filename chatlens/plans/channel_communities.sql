-- Channels joined by links from each one to the channel with the most similar set of chatters.
with recursive {decoded_week}, edges as (
  select distinct channel, author from decoded_wire where channel is not null and author is not null
), sizes as (
  select channel, count(*) as size from edges group by all
), pairs as (
  select a.channel, b.channel as other, count(*) as shared
  from edges a join edges b on b.author = a.author and b.channel <> a.channel
  group by all having count(*) >= 20
), links as (
  select p.channel, p.other
  from pairs p join sizes s on s.channel = p.channel join sizes o on o.channel = p.other
  qualify row_number() over (partition by p.channel order by p.shared / (s.size + o.size - p.shared) desc, p.other) = 1
), ways as (
  select channel, other from links union select other, channel from links
), names as (
  select distinct channel from decoded_wire where channel is not null
), reached as (
  select channel, channel as member from names
  union
  select r.channel, w.other from reached r join ways w on w.channel = r.member
), named as (
  select channel, min(member) as community from reached group by all
)
select channel, community, count(*) over (partition by community) as channels from named
