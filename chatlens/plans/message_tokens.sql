-- One row per non-empty word of each cleaned message.
with m as (
  select "timestamp" at time zone 'UTC' as ts, channel, author,
         trim(regexp_replace(content, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') as content
  from chat_messages
), t as (
  select ts, channel, author, unnest(string_split(content, ' ')) as word from m
)
select ts as "timestamp", channel, author, word from t where word <> ''
