"""Pre-run audits that detect records the resettlement would drop, double-count or misprice."""
