"""DataFrame transforms. Each works on batch and streaming input alike."""
