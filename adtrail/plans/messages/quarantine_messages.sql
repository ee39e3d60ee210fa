SELECT seq, if(outcome = 'unkeyable', 'key', 'parse') AS stage, outcome AS reason, hex(payload) AS payload_hex
FROM {{decoded_messages}}
WHERE outcome <> 'keyed'
