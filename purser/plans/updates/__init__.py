"""Plans that apply late-arriving corrections to the passenger store and its report."""
