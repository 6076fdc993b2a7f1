"""Allow or block URLs by host and path rules, using exact Bloom filter cascades."""
