"""Column builders: tag predicates, name rules, address texts and planar geometry."""
