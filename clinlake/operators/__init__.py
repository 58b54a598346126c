"""DataFrame -> DataFrame transforms: Silver flattening, versions, marts, quality."""
