"""Jobs that combine sources and operators to build each layer of the lake."""
