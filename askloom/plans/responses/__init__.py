"""Jobs that reshape unpacked exports."""
