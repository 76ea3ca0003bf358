"""PII detection: generators propose candidate spans, and calibrated boosted trees classify them."""
