SELECT account_type, seq, accountId, ts, instrument_key,
    if(instrument_key = '', 'unlink', 'link') AS action
FROM link_updates
