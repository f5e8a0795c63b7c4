"""Jobs over what was held on earlier dates: status, consent and segments."""
