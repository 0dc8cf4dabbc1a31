"""Domain-independent building blocks that keep work distributed across the cluster."""
