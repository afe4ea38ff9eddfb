-- Word totals per channel over every decoded record, stop words removed.
with {decoded_wire}, m as (
  select channel, trim(regexp_replace(content, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') as content
  from decoded_wire where channel is not null
), t as (
  select channel, unnest(string_split(content, ' ')) as word from m
)
select channel, word, count(*) as "count" from t
where word <> '' and lower(replace(word, 'İ', 'i' || chr(775))) not in ({stop_words})
group by channel, word
