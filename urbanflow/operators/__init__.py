"""DataFrame operators shared by the jobs: feed decoding, ordering, spatial search, graphs."""
