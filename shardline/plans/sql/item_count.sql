SELECT COUNT(*)::BIGINT AS items, (COUNT(*) + 1)::BIGINT AS vocabulary_size FROM merchant_index
