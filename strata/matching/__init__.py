"""Record linkage for cases that exact key joins miss: renamed samples, variant aliases and corrupted keys."""
