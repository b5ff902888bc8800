"""DataFrame -> DataFrame operators over frames, envelopes and ticks."""
