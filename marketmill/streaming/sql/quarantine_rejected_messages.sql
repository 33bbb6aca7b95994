SELECT DISTINCT topic, partition_id, offset_id, payload, reason FROM judged_messages WHERE reason IS NOT NULL
