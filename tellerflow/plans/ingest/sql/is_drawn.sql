-- An expression: whether the chance flag picks an event, with seed 42 and probability 0.05.
('0x' || substr(md5('42:' || event_id), 1, 8))::BIGINT / 4294967296 < 0.05
