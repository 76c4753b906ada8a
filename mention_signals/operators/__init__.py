"""DataFrame -> DataFrame operators of the mention-signal pipeline."""
