"""DataFrame-to-DataFrame operators. Each works on a bounded table and, where it
makes sense, on a streaming micro-batch."""
