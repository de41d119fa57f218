"""Hand-written HTML fixtures for common site layouts. All content is fictional."""

STORY = (
    "Harbour wall to be rebuilt",
    "The council voted on Monday to rebuild the old harbour wall, which the winter storms breached "
    "in two places.",
    "Work is to begin in May and should be done before the autumn tides, the engineer said.",
    "Boats will moor at the north quay until then.",
)

# Each template has placeholders for the headline and three paragraphs.
_TEMPLATES = {
    "blog": """<div id=page class="site right-sidebar"><header id=masthead class=site-header>
        <p class=site-title><a href=/>Quay Notes</a><p class=site-description>News of the port
        </header><div id=content class=site-content><main id=primary>
        <article class="post-7 post type-post status-publish tag-footer"><header class=entry-header>
        <h1 class=entry-title>{}</h1></header><div class=entry-content><p>{}<p>{}<p>{}</p>
        <div class=sharedaddy><h3>Share this:</h3><ul><li><a href=/m>Mail</a></ul></div></div>
        </article><div id=comments class=comments-area><h2>One thought</h2><ol class=comment-list>
        <li class=comment><p>About time too, it has been falling down for years.</ol></div></main>
        <aside class=widget-area><h2>Archives</h2><ul><li><a href=/5>May</a></ul></aside></div>
        <footer class=site-footer>Proudly made by hand</footer></div>""",
    "server form": """<form name=main method=post action=./Page.aspx><div><input type=hidden></div>
        <div id=TopMenu><a href=/>Start</a> <a href=/c>Council</a></div><div id=MainContent>
        <h1>{}</h1><div class=RichText><p>{}</p><p>{}</p><p>{}</p></div></div>
        <div id=PageFooter>Town hall, open on weekdays</div></form>""",
    "tables": """<table width=100%><tr><td class=banner colspan=2>The Quay Gazette<tr>
        <td class=menu><a href=/>Front</a><br><a href=/s>Sport</a><br><a href=/l>Letters</a>
        <td valign=top><h1>{}</h1>{}<br><br>{}<br><br>{}<tr><td class=footer colspan=2>
        Copyright the Gazette</table>""",
    "landmark roles": """<div role=banner><a href=/>Port Post</a></div><div role=navigation>
        <a href=/n>News</a> <a href=/w>Weather</a></div><div role=main><h1>{}</h1><p>{}</p><p>{}</p>
        <p>{}</p></div><div role=complementary><h2>Most read</h2><p>Ferry fares to rise</p></div>
        <div role=contentinfo>Printed and published at the port</div>""",
    "utility classes": """<div class="flex flex-col"><nav class="px-4 py-2"><a href=/>Port</a></nav>
        <main class="mx-auto max-w-2xl"><h1 class="text-3xl font-bold">{}</h1><p class=mt-4>{}</p>
        <p class=mt-4>{}</p><p class=mt-4>{}</p></main><footer class="text-sm">Made at sea</footer>
        </div>""",
    "newspaper": """<div class=consent-overlay><p>We and our partners store data on your device.
        <button>Accept</button></div><header><h1><a href=/>Daily Tide</a></h1></header>
        <div class="layout layout--with-ads"><article><h1>{}</h1><div class=article-body><p>{}</p>
        <div class="ad ad--inline"><span>Advertisement</span></div><p>{}</p>
        <aside class=related-links><a href=/x>Storm damage in pictures</a></aside><p>{}</p>
        <div style="display: none">Thanks for subscribing.</div></div></article></div>
        <footer><ul><li><a href=/p>Privacy</a></ul></footer>""",
    "documentation": """<div class="wy-grid-for-nav"><nav class=wy-nav-side><ul>
        <li><a href=/i>Introduction</a><li><a href=/u>Usage</a></ul></nav>
        <section class=wy-nav-content-wrap><div class=wy-nav-content><ul class=breadcrumbs>
        <li><a href=/>Docs</a></ul><div class=document><h1>{}</h1><p>{}</p><p>{}</p><p>{}</p></div>
        <footer>Built from the sources</footer></div></section></div>""",
    "second-level headline": """<div id=header><h1>Sailing Club</h1></div><div id=wrapper>
        <div class=post><h2>{}</h2><p>{}</p><p>{}</p><p>{}</p></div><div id=sidebar><h2>Links</h2>
        <ul><li><a href=/t>Tide tables</a></ul></div></div><div id=footer>Club secretary</div>""",
    "generated names": """<div class=css-1a><div class=css-2b><a href=/>Home</a>
        <a href=/t>Topics</a> <a href=/in>Sign in</a></div><div class=css-3c>
        <h1 class=css-4d>{}</h1><p class=css-5e>{}</p>
        <p class=css-5e>{}</p><p class=css-5e>{}</p></div><div class=css-6f><a href=/h>Help</a>
        <a href=/t>Terms</a></div></div>""",
    "long discussion": """<nav><a href=/>Forum</a></nav><div class="page has-comments"><article>
        <h1>{}</h1><p>{}</p><p>{}</p><p>{}</p></article><section id=comments>"""
    + """<div class=comment><p>I walked along there last week and could not believe how much of
        it has gone, they should have mended it years ago when it was cheap.</p></div>"""
    * 12
    + "</section></div>",
}

SITES = {name: template.format(*STORY) for name, template in _TEMPLATES.items()}
