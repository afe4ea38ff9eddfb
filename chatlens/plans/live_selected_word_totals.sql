-- Word totals of the ten most-watched English channels of one game, over decoded records.
with {decoded_wire}, l as (
  select *, row_number() over (partition by user_login order by viewer_count desc, user_name) as rk from live_streams
), chosen as (
  select user_login from l where rk = 1 and game_id = 771203 and language = 'en'
  order by viewer_count desc, user_name, user_login limit 10
), m as (
  select channel, trim(regexp_replace(content, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') as content
  from decoded_wire where channel in (select user_login from chosen)
), t as (
  select channel, unnest(string_split(content, ' ')) as word from m
)
select channel, word, count(*) as "count" from t
where word <> '' and lower(replace(word, 'İ', 'i' || chr(775))) not in ({stop_words})
group by channel, word
