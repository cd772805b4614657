"""DataFrame -> DataFrame transforms over the gateway logs."""
