"""DataFrame-to-DataFrame operators over Silver and Gold."""
