"""DataFrame-to-DataFrame operators over all encounters at once."""
