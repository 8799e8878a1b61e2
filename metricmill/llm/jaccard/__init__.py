"""An exact Jaccard self-join on word shingles, based on partitioning the shingle universe."""
