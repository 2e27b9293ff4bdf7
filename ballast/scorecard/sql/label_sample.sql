{{labels(performance)}}
